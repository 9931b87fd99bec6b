"""Removes passages that earlier documents already have, by digests of lines and their sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import prepare, saved, sized

UNIT_SCHEMA = "id long, unit int, start int, end int, words int, digest binary"
SPAN = "struct<start:int,end:int>"
SENTENCE_END = re.compile(r"[.!?] ")


def unit_ranges(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line, or of each sentence where a line has several."""
    begin = 0
    for line in text.split("\n"):
        start = 0
        for mark in SENTENCE_END.finditer(line):
            yield begin + start, begin + mark.end() - 1
            start = mark.end()
        yield begin + start, begin + len(line)
        begin += len(line) + 1


def text_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line or sentence that has a word: its document, number, code-point range, word count and digest.

    The digest (128 bits) is that of the lower-cased words with single spaces between them.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, number = text or "", 0
                for start, end in unit_ranges(text):
                    words = text[start:end].lower().split()
                    if words:
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
                        rows.append((key, number, start, end, len(words), digest))
                        number += 1
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "unit", "start", "end", "words", "digest"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, UNIT_SCHEMA)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """``id`` and ``removed``: the passages of each document that repeat earlier text.

    Units are lines, and sentences within lines, so that passages inside a paragraph are found too.
    Of equal units the first by document id and place stays. Consecutive repeats are one passage,
    and passages under ``min_words`` words stay, since headings and stock phrases repeat in sound
    texts. Ranges are code points of the original text; each ends before a blank, a line break or
    the end of the text. Documents without such passages are not returned. Rows that repeat an id must
    repeat its text: they count as one document. Rows with a null id are kept whole.
    """
    units = saved(text_units(docs, id_col, text_col))
    place = F.struct("id", "unit")
    first = saved(units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    repeats = units.join(first, "digest").where(place > F.col("first"))
    in_order = Window.partitionBy("id").orderBy("unit")
    numbered = repeats.withColumns({"run": F.col("unit") - F.dense_rank().over(in_order), "last": F.lag("unit").over(in_order)})
    passages = (numbered.where("last is null or last < unit").groupBy("id", "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
                .where(F.col("words") >= min_words))
    return passages.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with the repeated passages cut from the text, and their original ranges in ``removed``.

    A null text stays null; a document without repeats has an empty ``removed``. A column of
    ``docs`` named removed is replaced.
    """
    docs = docs.drop("removed")
    passages = saved(repeated_passages(docs, id_col, text_col, min_words).withColumnRenamed("id", id_col))
    text, removed = F.col(text_col), F.col("removed")
    ends = F.concat(F.transform(removed, lambda r: r["start"]), F.array(F.char_length(text)))
    begins = F.concat(F.array(F.lit(0)), F.transform(removed, lambda r: r["end"] + 1))
    kept = F.array_join(F.zip_with(begins, ends, lambda b, e: F.substring(text, b + 1, F.greatest(e - b, F.lit(0)))), "")
    return (docs.join(sized(passages), id_col, "left")
            .withColumn(text_col, F.when(removed.isNotNull(), kept).otherwise(text))
            .withColumn("removed", F.coalesce(removed, F.array().cast(f"array<{SPAN}>"))).select(*docs.columns, "removed"))
