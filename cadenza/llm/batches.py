"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import shared_dir, ship_package

# Upper-case A-Z to lower case; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty, so that tasks get bytes without decoding."""
    return F.coalesce(F.encode(F.col(column).cast("string"), "UTF-8"), F.lit(b""))


def prepare(spark: SparkSession) -> None:
    """Make the package importable on the executors and the checkpoint folder known."""
    ship_package(spark)
    shared_dir(spark)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    Later steps neither recompute it nor depend on the executor that made it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for a broadcast join if it has few enough rows; otherwise joins shuffle it.

    For narrow tables that were saved before, as their rows are counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def pieces(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``max_bytes`` of one binary column (one row at least)."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        length = len(value.as_buffer() or b"")
        if i > start and size + length > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)
