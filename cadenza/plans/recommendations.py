"""Recommendation jobs: seed matching, nearest neighbours and centroid cosine search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import recommend as rec
from cadenza.operators import titles
from cadenza.operators.popularity import predict_popularity
from cadenza.sources.csv import csv_folder_scan
from cadenza.sources.tables import read_table

# Cells beyond 1 / (1 + this) of a track's current fifth distance aren't searched by the approximate job.
SEARCH_ERROR = 1.0


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.track_feature_table(read_table(spark, data_dir, "audio_features"), read_table(spark, data_dir, "tracks"))


def _playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlists")


def track_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case numeric table of tracks with audio features."""
    return _items(spark, data_dir)


def playlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each playlist's titles the catalogue and the recommenders know."""
    return rec.playlist_coverage(_playlists(spark, data_dir), read_table(spark, data_dir, "tracks"), _items(spark, data_dir))


def correct_playlist_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored title that each typed playlist entry means, despite misspellings."""
    return titles.closest_titles(read_table(spark, data_dir, "typed_playlists"), read_table(spark, data_dir, "tracks"))


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs stored under several track ids, so that they can count once."""
    return titles.duplicate_recordings(read_table(spark, data_dir, "tracks"))


def predict_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tracks do better or worse than their sound, album and artist suggest."""
    return predict_popularity(*(read_table(spark, data_dir, t) for t in ("tracks", "albums", "artists", "audio_features")))


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high the cosine recommender ranks a song withheld from each playlist."""
    return rec.withheld_title_ranks(_playlists(spark, data_dir), _items(spark, data_dir))


def feature_table_from_csv(spark: SparkSession, tracks_folder: str, features_folder: str) -> DataFrame:
    """The recommenders' input from folders of exported CSV files; text that states no number counts as missing."""
    tracks = csv_folder_scan(spark, tracks_folder)
    tracks = tracks.withColumn("explicit", F.col("explicit").try_cast("boolean").cast("int"))
    return rec.track_feature_table(csv_folder_scan(spark, features_folder), tracks)


def tracks_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.tracks_by_title(_playlists(spark, data_dir), read_table(spark, data_dir, "tracks"))


def seed_track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.seed_track_match(_playlists(spark, data_dir), _items(spark, data_dir))


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.knn_neighbors(_playlists(spark, data_dir), _items(spark, data_dir))


def recommend_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_knn(_playlists(spark, data_dir), _items(spark, data_dir))


def recommend_knn_keep_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_knn(_playlists(spark, data_dir), _items(spark, data_dir), exclude_seeds=False)


def recommend_knn_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_knn(_playlists(spark, data_dir), _items(spark, data_dir), scale="minmax")


def playlist_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.playlist_centroid(_playlists(spark, data_dir), _items(spark, data_dir))


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.cosine_scores(_playlists(spark, data_dir), _items(spark, data_dir))


def recommend_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_cosine(_playlists(spark, data_dir), _items(spark, data_dir))


def recommend_cosine_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_cosine(_playlists(spark, data_dir), _items(spark, data_dir), scale="zscore")


def catalogue_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.catalogue_neighbours(_items(spark, data_dir))


def catalogue_neighbours_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``catalogue_neighbours``, on z-scored instead of min-max scaled features."""
    return rec.catalogue_neighbours(_items(spark, data_dir), scale="zscore")


def approx_catalogue_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.catalogue_neighbours(_items(spark, data_dir), error=SEARCH_ERROR)
