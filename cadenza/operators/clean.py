"""Column clean-up of the catalogue tables and projections used before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cadenza.functions.casts import to_whole_int
from cadenza.functions.dates import parse_partial_date, parse_strict_date


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns in order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the listed columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*columns)


def clean_artists(artists: DataFrame) -> DataFrame:
    """Rename the link column to ``site_url``; followers as int (non-whole values give NULL)."""
    dtype = artists.schema["followers"].dataType
    return artists.select(
        "id",
        to_whole_int(F.col("followers"), dtype).alias("followers"),
        "name",
        "popularity",
        F.col("external_urls").alias("site_url"),
    )


def clean_albums(albums: DataFrame) -> DataFrame:
    """Rename the link column and split the (partial) release date into year, month and day."""
    date = parse_partial_date("release_date")
    return albums.select(
        "id", "artist_id", "name", "album_type", "label", "popularity", "release_date_precision",
        "total_tracks",
        F.col("external_urls").alias("site_url"),
        F.year(date).alias("release_year"),
        F.month(date).alias("release_month"),
        F.dayofmonth(date).alias("release_day"),
    )


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Rename the link column to ``site_url``; explicit as boolean."""
    return tracks.select(
        "id", "artist_id", "album_id", "disc_number",
        F.col("explicit").try_cast("boolean").alias("explicit"),
        "name", "track_number", "popularity", "duration_ms",
        F.col("external_urls").alias("site_url"),
    )


def parse_release_dates(albums: DataFrame) -> DataFrame:
    """Strict and lenient readings of each album's release date."""
    return albums.select(
        "id", "release_date",
        parse_strict_date("release_date").alias("strict_date"),
        parse_partial_date("release_date").alias("partial_date"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in table order (booleans are not numeric)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only integer and floating-point columns, in table order."""
    return df.select(*numeric_columns(df))
