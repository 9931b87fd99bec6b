"""Token counts per document from flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import prepare

BLOCK_SCHEMA = "file string, block long, ends array<long>"


def block_ends(tokens: np.ndarray, separator: int, block_tokens: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per block: its number and the positions of its separators in the file.

    Tokens after the last separator are a document too, which ends with the file.
    """
    for block, start in enumerate(range(0, len(tokens), block_tokens)):
        part = tokens[start:start + block_tokens]
        ends = np.flatnonzero(part == separator) + start
        if start + len(part) == len(tokens) and tokens[-1] != separator:
            ends = np.append(ends, len(tokens))
        yield block, ends


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2,
                 block_tokens: int = 1 << 20) -> DataFrame:
    """One row per document of the token files in ``path``: file, document, start and n_tokens.

    A file is a run of little-endian token ids of ``token_bytes`` bytes (1, 2, 4 or 8), with
    ``separator`` after each document. Each block is searched by itself. A running sum of the
    separators and the last one before each block then number the documents and join those
    that go over block ends. ``start`` is the position of a document's first token in its file;
    an empty document has 0 tokens, an empty file no rows, and bytes at the end of a file that
    make no whole token are ignored. A task holds one file.
    """
    prepare(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                data = content.as_buffer()
                tokens = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
                for block, ends in block_ends(tokens, separator, block_tokens):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                        ["file", "block", "ends"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    blocks = files.mapInArrow(run, BLOCK_SCHEMA)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select("file", "ends", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
                             F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("open"))
    ends = stitched.select("file", "before", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.coalesce(F.get("ends", F.col("i") - 1) + 1, F.col("open"))
    return ends.select("file", (F.col("before") + F.col("i")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"))
