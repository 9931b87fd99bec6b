"""Cleaning, profiling and exploratory reports over the catalogue tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import clean, joins, profile
from cadenza.sources.tables import read_catalog, read_table


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists with ``site_url`` and integer followers."""
    return clean.clean_artists(read_table(spark, data_dir, "artists"))


def clean_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums with ``site_url`` and release year, month and day."""
    return clean.clean_albums(read_table(spark, data_dir, "albums"))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with ``site_url`` and boolean explicit flag."""
    return clean.clean_tracks(read_table(spark, data_dir, "tracks"))


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict and partial release dates of every album."""
    return clean.parse_release_dates(read_table(spark, data_dir, "albums"))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of audio_features, as used for correlations."""
    return clean.select_numeric(read_table(spark, data_dir, "audio_features"))


def features_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audio features joined to their tracks, both durations kept."""
    return joins.features_with_tracks(read_table(spark, data_dir, "audio_features"),
                                      read_table(spark, data_dir, "tracks"))


def tracks_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks joined to their credited artists with suffixed shared columns."""
    return joins.tracks_with_artists(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artists"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary- and foreign-key violations of the four catalogue tables."""
    return joins.key_violations(read_catalog(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_schema(read_catalog(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_catalog(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_catalog(spark, data_dir), approximate=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(read_catalog(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(read_catalog(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(read_catalog(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage of the 16 recommendation features over tracks with audio features."""
    joined = joins.features_with_tracks(read_table(spark, data_dir, "audio_features"),
                                        read_table(spark, data_dir, "tracks"))
    return profile.null_percentages(joined, schemas.KNN16)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_histograms(read_table(spark, data_dir, "audio_features"), schemas.AUDIO_NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_table(spark, data_dir, "audio_features"), schemas.AUDIO_NUMERIC)


def albums_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums per year, counting year-only and year-month dates."""
    dates = clean.parse_release_dates(read_table(spark, data_dir, "albums"))
    return profile.count_by_year(dates, "partial_date")


def albums_per_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums per year, counting complete dates only."""
    dates = clean.parse_release_dates(read_table(spark, data_dir, "albums"))
    return profile.count_by_year(dates, "strict_date")


def artist_track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.artist_track_stats(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artists"))


def artist_track_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.artist_track_stats(read_table(spark, data_dir, "tracks"), read_table(spark, data_dir, "artists"),
                                      by="id")


def output_popularity_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between an artist name's number of songs and their mean popularity."""
    return profile.correlation(artist_track_stats(spark, data_dir), "num_songs", "avg_popularity")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers against popularity of artists on a 20 x 20 grid."""
    return profile.density_grid(read_table(spark, data_dir, "artists"), "followers", "popularity")


def songs_popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-artist song count against mean popularity on a 20 x 20 grid."""
    return profile.density_grid(artist_track_stats(spark, data_dir), "num_songs", "avg_popularity")


def explore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report as one long table: (report, table_name, item, measure, value).

    It gathers the profile, missing values, numeric summaries, histograms, correlations,
    albums per year and the per-artist song statistics with their correlation.
    """
    def rows(report, df, table, item, measures):
        stack = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                          for m in measures])
        return df.select(F.lit(report).alias("report"), table.alias("table_name"),
                         item.cast("string").alias("item"), F.inline(stack))

    parts = [
        rows("profile", profile_schema(spark, data_dir), F.col("table_name"), F.col("column_name"),
             ["non_null", "row_count"]),
        rows("nulls", null_counts(spark, data_dir), F.col("table_name"), F.col("column_name"), ["nulls"]),
        rows("describe", describe_numeric(spark, data_dir), F.col("table_name"), F.col("column_name"),
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        rows("histogram", feature_histograms(spark, data_dir), F.lit("audio_features"),
             F.concat_ws("#", "column_name", "bin"), ["bin_lo", "bin_hi", "n"]),
        rows("correlation", correlation_matrix(spark, data_dir), F.lit("audio_features"),
             F.concat_ws("~", "col_a", "col_b"), ["r"]),
        rows("albums_per_year", albums_per_year(spark, data_dir), F.lit("albums"), F.col("release_year"),
             ["albums"]),
        rows("artist_stats", artist_track_stats(spark, data_dir), F.lit("tracks"), F.col("name"),
             ["num_songs", "avg_popularity"]),
        rows("output_popularity_corr", output_popularity_corr(spark, data_dir), F.lit("tracks"), F.lit("all"),
             ["r", "n_artists"]),
        rows("followers_popularity", scatter_density(spark, data_dir), F.lit("artists"),
             F.concat_ws("#", "x_bin", "y_bin"), ["n"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
