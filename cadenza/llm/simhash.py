"""Near-duplicate documents by SimHash fingerprints and a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import LOWER, prepare, saved, utf8
from cadenza.llm.components import connected_components

HASH_SEED = 42
BLOCK = 65_536  # shingles whose bits are unpacked at once
CODE_BITS = 63  # length of the Hamming code; each of its words is an anchor
CODE_RADIUS = 1  # every 63-bit string is at most one bit from an anchor


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: each bit is set if it is set in over half the shingle hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(start + BLOCK, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every document.

    A-Z are lower-cased, words end at ASCII white space and shingles count as often as
    they occur. A text of fewer words is one shingle; one without words (also null) gets 0.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("body"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def code_steps(reach: int) -> list[tuple[int, int]]:
    """For every syndrome, the bit masks of up to ``reach`` bits that lead to a word of the code.

    Bit p - 1 stands for position p of the Hamming code. The syndrome of a string is the XOR
    of the positions that are set, and the words of the code are those with syndrome 0.
    """
    steps = []
    for size in range(reach + 1):
        for positions in combinations(range(1, CODE_BITS + 1), size):
            syndrome = mask = 0
            for p in positions:
                syndrome, mask = syndrome ^ p, mask | 1 << (p - 1)
            steps.append((syndrome, mask))
    return steps


def linked(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A tree of links for each set of fingerprints joined by steps of at most ``max_bits`` bits."""
    left = np.arange(len(prints))
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                yield from ((int(ids[root]), int(ids[i])) for i in found)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most ``max_bits`` (0 to 4) bits apart.

    ``prints`` has distinct ``fingerprint`` values with an ``id`` each. The anchors are the
    words of the Hamming code of length 63, whose covering radius is 1. Two fingerprints d
    bits apart have a point between them at most d/2 bits (rounded up) from either, and that
    point has an anchor within the covering radius. So each fingerprint goes to all anchors
    within the radius plus half the threshold (32 of them for 2 bits), and each linked pair
    meets at one. An anchor can hold only the fingerprints this close to it, 4,034 for 2 bits,
    however many near copies the data hold. Of the pairs at an anchor only a tree is returned,
    which connects the same fingerprints.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    spark = prints.sparkSession
    prepare(spark)
    steps = spark.createDataFrame(code_steps(CODE_RADIUS + (max_bits + 1) // 2), "syndrome int, step long")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    syndrome = F.lit(0)
    for bit in range(6):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> bit & 1)
        syndrome = syndrome + (F.bit_count(low.bitwiseAND(F.lit(mask))) % 2) * (1 << bit)
    at_anchors = (prints.withColumn("syndrome", syndrome.cast("int"))
                  .join(F.broadcast(steps), "syndrome")
                  .select(low.bitwiseXOR(F.col("step")).alias("anchor"), "fingerprint", "id")
                  .repartition("anchor").sortWithinPartitions("anchor"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)  # the last anchor of a batch may go on in the next one
        for batch in batches:
            kept = np.hstack([kept, np.vstack([c.to_numpy() for c in batch.columns])])
            last = int(np.searchsorted(kept[0], kept[0][-1])) if kept.shape[1] else 0
            yield from trees(kept[:, :last])
            kept = kept[:, last:]
        yield from trees(kept)

    def trees(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1], True]) if rows.shape[1] else []
        links = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                links.extend(linked(rows[1, start:end].view(np.uint64), rows[2, start:end], max_bits))
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return at_anchors.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``id``, signed ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and the
    component is the smallest id that links lead to. Equal fingerprints are one node of the
    graph, so a group of copies of any size costs one row. Repeated rows give repeated rows. Rows
    with a null id link others; their component is null if no row in it has an id. An empty table
    gives an empty result.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    prints = nodes.select("fingerprint", F.col("fingerprint").alias("id"))
    groups = saved(connected_components(fingerprint_links(prints, max_bits)).toDF("fingerprint", "group"))
    groups = groups.union(groups.select("group", "group").distinct())  # the smallest of a group has no row of its own
    linked_ids = groups.join(nodes, "fingerprint").groupBy("group").agg(F.min("id").alias("component_id"))
    of_print = saved(groups.join(linked_ids, "group").select("fingerprint", "component_id"))
    alone = nodes.join(of_print, "fingerprint", "left_anti").select("fingerprint", F.col("id").alias("component_id"))
    return marked.join(saved(of_print.union(alone)), "fingerprint").select("id", "fingerprint", "component_id")
