"""Audio-feature preparation jobs over the ten preparation features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import features as feat
from cadenza.operators.clusters import cluster_vectors
from cadenza.schemas import PREP10
from cadenza.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audio_features")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_moments(_features(spark, data_dir), PREP10)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_mean(_features(spark, data_dir), PREP10)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.assemble_features(_features(spark, data_dir), PREP10)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.prepare_features(_features(spark, data_dir), PREP10).select("id", "scaled_features")


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.zscore_features(_features(spark, data_dir), PREP10)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.prepare_features(_features(spark, data_dir), PREP10)


def cluster_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight groups of tracks with similar sound, by their min-max scaled features."""
    return cluster_vectors(prepare_features(spark, data_dir), "scaled_features", len(PREP10))
