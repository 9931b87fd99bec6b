"""Finds passages of benchmark items in documents with an FM-index per shard."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import LOWER, pieces, prepare, saved, utf8
from cadenza.llm.fm_index import FMIndex

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
SHARD_BYTES = 4 << 20  # text that one index covers
BLOCK_BYTES = 4 << 20  # benchmark text that is searched for at once
HIT_SCHEMA = "id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The word windows of benchmark items, as rows of word ids with zeros before shorter ones."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        ids, rows, self.lengths, self.owners = [], [], [], []
        size = 0
        for number, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            gap = max(0, window - len(words)) if words else 0
            count = max(1, len(words) - window + 1) if words else 0
            ids += [0] * gap + words
            rows.append(np.arange(size, size + count))
            self.lengths.append(np.full(count, min(window, len(words))))
            self.owners.append(np.full(count, number))
            size += gap + len(words)
        if size:
            self.rows = np.lib.stride_tricks.sliding_window_view(np.array(ids, np.int32), window)[np.concatenate(rows)]
            self.lengths, self.owners = np.concatenate(self.lengths), np.concatenate(self.owners)
        self.shortest = int(self.lengths.min()) if size else 0


@lru_cache(1)
def unpacked(block: bytes, window: int) -> Phrases:
    """The phrases of a compressed block. A task that has only one keeps it."""
    return Phrases(pickle.loads(zlib.decompress(block)), window)


Hit = tuple[int, int, int, set[str]]


def find_phrases(texts: list[list[bytes]], phrases: Phrases) -> Iterator[Hit]:
    """The number of the text, the word range and the items for every occurrence of a phrase in split texts.

    A phrase has only benchmark words. So the index holds the stretches of benchmark words that are
    as long as the shortest phrase, with a gap after each; the rest of the text can't hold a phrase.
    """
    ids = [np.zeros(1, np.int64)]
    for words in texts:
        ids.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words)))
        ids.append(np.zeros(1, np.int64))
    every = np.concatenate(ids)
    gaps = np.flatnonzero(every == 0)
    long = np.flatnonzero(np.diff(gaps) > phrases.shortest) if phrases.shortest else []
    if not len(long):
        return
    sizes = gaps[long + 1] - gaps[long]
    places = np.arange(sizes.sum()) + np.repeat(gaps[long] + 1 - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    index = FMIndex(every[places])
    low, high = index.search(phrases.rows)
    found = np.flatnonzero(high > low)
    # Equal phrases of several items have the same range, which is located once.
    ranges, phrase_of = np.unique(np.c_[low, high, phrases.lengths][found], axis=0, return_inverse=True)
    owners: list[set[str]] = [set() for _ in ranges]
    for phrase, owner in zip(phrase_of.ravel().tolist(), phrases.owners[found].tolist()):
        owners[phrase].add(phrases.items[owner])
    number = ranges[:, 1] - ranges[:, 0]
    phrase = np.repeat(np.arange(len(ranges)), number)
    rows = np.arange(number.sum()) + np.repeat(ranges[:, 0] - np.r_[0, np.cumsum(number)[:-1]], number)
    at = places[index.locate(rows)]
    first = np.r_[0, np.cumsum([len(words) + 1 for words in texts])] + 1  # place of each text's first word
    text = np.searchsorted(first, at, "right") - 1
    start = at - first[text]
    for t, s, e, p in zip(text.tolist(), start.tolist(), (start + ranges[phrase, 2]).tolist(), phrase.tolist()):
        yield t, s, e, owners[p]


def joined(ranges: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """The ranges in order, with those that touch or overlap as one."""
    spans: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    return spans


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Per document: ``id``, ``n_words``, merged word ranges ``spans`` that occur in items, and their ``items``.

    A document word is hit if it lies in ``window`` consecutive words of an item; an item of
    fewer words must occur as a whole. Null and empty texts have no words, an item without an
    id counts by the name ''. Each input row gives one row, also if ids repeat or are null.

    The benchmark goes to all tasks as compressed blocks of bounded size. A task searches each part
    of its documents for one block after another, so the driver and the tasks unpack one at a time.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = saved(benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), utf8(item_text_col).alias("body")))
    count = -(-(items.agg(F.sum(F.length("body"))).first()[0] or 0) // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item", "body"), F.lit(count))
    lists = items.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item", "body")).alias("items"))
    blocks = [spark.sparkContext.broadcast(zlib.compress(pickle.dumps([(r[0], bytes(r[1])) for r in row["items"]]), 1))
              for row in lists.toLocalIterator()]
    kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (part for batch in batches for part in pieces(batch, 1, SHARD_BYTES)):
            texts = [split_words(text) for text in shard.column(1).to_pylist()]
            ranges: list[set[tuple[int, int]]] = [set() for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for block in blocks:
                for text, start, end, owners in find_phrases(texts, unpacked(block.value, window)):
                    ranges[text].add((start, end))
                    found[text] |= owners
            columns = list(map(len, texts)), list(map(joined, ranges)), list(map(sorted, found))
            yield pa.RecordBatch.from_arrays([shard.column(0), *map(pa.array, columns, kinds)], ["id", "n_words", "spans", "items"])

    return docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("body")).mapInArrow(run, HIT_SCHEMA)


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **columns) -> DataFrame:
    """``benchmark_hits`` with ``n_hit`` words and ``contaminated``: at least one word in ``one_in`` is hit."""
    hits = benchmark_hits(docs, benchmark, **columns)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
