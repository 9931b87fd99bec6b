"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import CATALOG
from cadenza.session import path_exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A catalogue table, or an empty one with its columns where none is stored yet."""
    if path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], CATALOG[name])


def read_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four catalogue tables keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in ("artists", "albums", "tracks", "audio_features")}
