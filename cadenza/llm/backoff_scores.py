"""Language-model scores of documents: stupid backoff over count tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import LOWER, pieces, prepare, saved, utf8

BEGIN = 0  # number of the place before a text
FREQUENT_WORDS = (1 << 20) - 1  # words with a short number, which every task knows; all others go by their hash
NO_ID = -1 << 63
PART_BYTES = 4 << 20


def word_ids(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, so that tasks need no common vocabulary."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


def count_words(rows: DataFrame) -> DataFrame:
    """``word`` (its id) and ``n`` over all texts, summed in each task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1, 4 * PART_BYTES):
                counts = Counter()
                for text in part.column(1):
                    counts.update(text.as_py().translate(LOWER).split())
                yield pa.RecordBatch.from_arrays([pa.array(word_ids(counts)),
                                                  pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return rows.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The ids and counts of the words that occur most often, the most frequent first; ``most`` at the utmost."""
    sizes = sorted(words.groupBy("n").count().collect(), reverse=True)
    room = np.cumsum([size for _, size in sizes]) <= most
    if not room.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = words.filter(F.col("n") >= sizes[room.sum() - 1][0]).toArrow()
    ids, n = (found.column(c).to_numpy() for c in ("word", "n"))
    order = np.lexsort((ids, -n))
    return ids[order], n[order]


def numbered(ids: np.ndarray, known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Word ids as numbers: the place from 1 among the frequent words (``known``, sorted), else a negative number from the hash."""
    at = np.minimum(np.searchsorted(known, ids), max(len(known) - 1, 0))
    rare = ids | NO_ID
    return np.where(known[at] == ids, places[at] + 1, rare) if len(known) else rare


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = 0.4,
                   most_frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``id``, ``n_words`` and ``score``, the mean natural log of the stupid-backoff score per word.

    A word after another scores count(pair) / count(first) if more than one document has
    the pair, else ``backoff`` times its share of all words: a pair that no other document has
    says nothing but that this one has it. Every word and pair is counted, over all documents.

    The pairs of each document are counted in the task that reads it and shuffled once, by pair.
    Frequent words have short numbers there, two of which fit one column, and their counts are known to
    every task; only the counts of other words are joined by a shuffle. A pair has one row per document
    at most. Words are lower-cased (A-Z) and end at ASCII white space. A text without words (also
    null) has 0 words and a null score. Rows that repeat an id must repeat its text; each is scored alike. Rows
    with a null id count like all others, but can't be told apart and get no score.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("body"))
    known = rows.withColumn("id", F.coalesce("id", F.lit(NO_ID)))
    words = saved(count_words(rows))
    total, texts = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], rows.count()
    frequent, often = frequent_words(words, min(most_frequent, FREQUENT_WORDS))
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], order))
    counts = spark.createDataFrame(pa.table({"key": np.arange(len(often) + 1), "total": np.r_[texts, often]}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1, PART_BYTES):
                places = defaultdict(count(1).__next__)  # of the words in this part; 0 is the place before a text
                pairs, numbers, sizes = [], [], []
                for text in part.column(1):
                    split = text.as_py().translate(LOWER).split()
                    found = np.fromiter(map(places.__getitem__, split), np.int64, len(split))
                    pair, number = np.unique(np.r_[0, found[:-1]][:len(found)] << 32 | found, return_counts=True)
                    pairs.append(pair)
                    numbers.append(number)
                    sizes.append(len(pair))
                if sum(sizes):
                    pair, ids = np.concatenate(pairs), np.r_[BEGIN, numbered(word_ids(places), *shared.value)]
                    first, word = ids[pair >> 32], ids[pair & 0xFFFFFFFF]
                    short = (first >= 0) & (word >= 0)
                    columns = [np.where(short, first << 20 | word, first), np.where(short, 0, word),
                               np.concatenate(numbers).astype(np.int32), np.repeat(part.column(0).to_numpy(), sizes)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "word", "n", "id"])

    pairs = known.mapInArrow(run, "pair long not null, word long not null, n int not null, id long not null")
    same = Window.partitionBy("pair", "word")
    # A common pair needs the count of its first word, any other that of its second.
    common, short = F.col("common"), F.col("word") == 0
    key = (F.when(common, F.when(short, F.shiftright("pair", 20)).otherwise(F.col("pair")))
           .otherwise(F.when(short, F.col("pair").bitwiseAND(F.lit(FREQUENT_WORDS))).otherwise(F.col("word"))))
    found = (pairs.select("*", F.sum("n").over(same).alias("both"), (F.min("id").over(same) < F.max("id").over(same)).alias("common"))
             .select("id", "n", key.alias("key"), F.when(common, -F.col("n")).otherwise(F.col("n")).alias("times"),
                     (F.col("n") * F.log(F.when(common, F.col("both")).otherwise(F.lit(backoff / max(total, 1))))).alias("log"))
             .join(F.broadcast(counts), "key", "left"))
    # Counts that not every task knows are joined once per document and word.
    other = F.col("total").isNull()
    found = (found.groupBy("id", F.when(other, F.col("key")).alias("key"))
             .agg(F.sum("n").alias("n"), F.sum(F.col("log") + F.when(other, 0.0).otherwise(F.col("times") * F.log("total"))).alias("log"),
                  F.sum(F.when(other, F.col("times")).otherwise(0)).alias("times")))
    # Where no count is missing, the document's id stands in for the key, as a number that no such word has. This spreads the rows.
    found = found.withColumn("key", F.coalesce("key", F.col("id").bitwiseAND(F.lit(~NO_ID))))
    rare = (words.filter(F.col("n") < int(often[-1])) if len(often) else words).select(
        F.col("word").bitwiseOR(F.lit(NO_ID)).alias("key"), F.col("n").alias("total"))
    scored = found.join(rare, "key", "left").groupBy("id").agg(
        F.sum("n").alias("n_words"), F.sum(F.col("log") + F.when(F.col("times") == 0, 0.0).otherwise(F.col("times") * F.log("total"))).alias("log"))
    copies = F.when(F.col("id").isNotNull(), F.count("*").over(Window.partitionBy("id")))
    return rows.select("id").join(scored, "id", "left").select(
        "id", F.coalesce((F.col("n_words") / copies).cast("long"), F.lit(0)).alias("n_words"), (F.col("log") / F.col("n_words")).alias("score"))
