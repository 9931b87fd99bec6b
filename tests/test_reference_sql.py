"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from cadenza.plans import analysis, features, ingest, recommendations, reference_sql as ref
from tests.helpers import diff_rows, duck, same_rows

CATALOG = ["artists", "albums", "tracks", "audio_features"]

CASES = [
    (analysis.clean_artists, ref.CLEAN_ARTISTS_SQL, CATALOG),
    (analysis.clean_tracks, ref.CLEAN_TRACKS_SQL, CATALOG),
    (analysis.select_numeric, ref.SELECT_NUMERIC_SQL, CATALOG),
    (analysis.features_with_tracks, ref.FEATURES_WITH_TRACKS_SQL, CATALOG),
    (analysis.tracks_with_artists, ref.TRACKS_WITH_ARTISTS_SQL, CATALOG),
    (analysis.artist_track_stats, ref.ARTIST_TRACK_STATS_SQL, CATALOG),
    (analysis.artist_track_stats_by_id, ref.ARTIST_TRACK_STATS_BY_ID_SQL, CATALOG),
    (ingest.decode_responses, ref.DECODE_RESPONSES_SQL, ["api_responses"]),
    (ingest.response_rejects, ref.RESPONSE_REJECTS_SQL, ["api_responses"]),
    (analysis.key_violations, ref.KEY_VIOLATIONS_SQL, CATALOG),
    (recommendations.track_feature_table, ref.TRACK_FEATURE_TABLE_SQL, CATALOG),
    (recommendations.tracks_by_title, ref.TRACKS_BY_TITLE_SQL, CATALOG + ["playlists"]),
    (recommendations.seed_track_match, ref.SEED_TRACK_MATCH_SQL, CATALOG + ["playlists"]),
    (features.feature_moments, ref.FEATURE_MOMENTS_SQL, CATALOG),
    (analysis.null_percentages, ref.NULL_PERCENTAGES_SQL, CATALOG),
    (analysis.profile_schema, ref.PROFILE_SCHEMA_SQL, CATALOG),
    (analysis.null_counts, ref.NULL_COUNTS_SQL, CATALOG),
    (analysis.describe_numeric, ref.DESCRIBE_NUMERIC_SQL, CATALOG),
    (analysis.correlation_matrix, ref.CORRELATION_MATRIX_SQL, CATALOG),
    (ingest.cap_albums_tracks, ref.CAP_ALBUMS_TRACKS_SQL, CATALOG),
    (ingest.normalize_artists, ref.NORMALIZE_ARTISTS_SQL, ["api_responses"]),
    (ingest.normalize_tracks, ref.NORMALIZE_TRACKS_SQL, ["api_responses"]),
    (ingest.normalize_audio_features, ref.NORMALIZE_AUDIO_FEATURES_SQL, ["api_responses"]),
    (ingest.latest_record_per_id, ref.LATEST_RECORD_PER_ID_SQL, ["api_responses"]),
    (ingest.append_batch, ref.APPEND_BATCH_SQL, CATALOG + ["api_responses"]),
    (ingest.upsert_artists, ref.UPSERT_ARTISTS_SQL, CATALOG + ["api_responses"]),
    (ingest.fk_filter_tracks, ref.FK_FILTER_TRACKS_SQL, CATALOG + ["api_responses"]),
    (ingest.seed_names, ref.SEED_NAMES_SQL, ["seed_lines"]),
    (ingest.unmatched_seeds, ref.UNMATCHED_SEEDS_SQL, ["seed_lines", "api_responses"]),
    (ingest.normalize_albums, ref.NORMALIZE_ALBUMS_SQL, ["api_responses"]),
    (ingest.upsert_albums, ref.UPSERT_ALBUMS_SQL, CATALOG + ["api_responses"]),
    (ingest.expand_catalog, ref.EXPAND_CATALOG_SQL, ["seed_lines", "api_responses"]),
    (analysis.parse_release_dates, ref.PARSE_RELEASE_DATES_SQL, CATALOG),
    (analysis.clean_albums, ref.CLEAN_ALBUMS_SQL, CATALOG),
    (analysis.albums_per_year, ref.ALBUMS_PER_YEAR_SQL, CATALOG),
    (analysis.albums_per_year_strict, ref.ALBUMS_PER_YEAR_STRICT_SQL, CATALOG),
    (analysis.describe_categorical, ref.DESCRIBE_CATEGORICAL_SQL, CATALOG),
    (ingest.lookup_batches, ref.LOOKUP_BATCHES_SQL, CATALOG),
    (analysis.feature_histograms, ref.FEATURE_HISTOGRAMS_SQL, CATALOG),
    (analysis.scatter_density, ref.SCATTER_DENSITY_SQL, CATALOG),
    (analysis.songs_popularity_density, ref.SONGS_POPULARITY_DENSITY_SQL, CATALOG),
    (analysis.output_popularity_corr, ref.OUTPUT_POPULARITY_CORR_SQL, CATALOG),
    (ingest.replay_crawl_days, ref.REPLAY_CRAWL_DAYS_SQL, CATALOG + ["api_responses"]),
    (ingest.upsert_tracks, ref.UPSERT_TRACKS_SQL, CATALOG + ["api_responses"]),
    (ingest.upsert_audio_features, ref.UPSERT_AUDIO_FEATURES_SQL, CATALOG + ["api_responses"]),
    (ingest.fk_filter_audio_features, ref.FK_FILTER_AUDIO_FEATURES_SQL, CATALOG + ["api_responses"]),
    (recommendations.knn_neighbors, ref.KNN_NEIGHBORS_SQL, CATALOG + ["playlists"]),
    (recommendations.recommend_knn, ref.RECOMMEND_KNN_SQL, CATALOG + ["playlists"]),
    (recommendations.recommend_knn_keep_seeds, ref.RECOMMEND_KNN_KEEP_SEEDS_SQL, CATALOG + ["playlists"]),
    (recommendations.playlist_centroid, ref.PLAYLIST_CENTROID_SQL, CATALOG + ["playlists"]),
    (features.impute_mean, ref.IMPUTE_MEAN_SQL, CATALOG),
    (features.assemble_features, ref.ASSEMBLE_FEATURES_SQL, CATALOG),
    (features.minmax_scale, ref.MINMAX_SCALE_SQL, CATALOG),
    (features.zscore_features, ref.ZSCORE_FEATURES_SQL, CATALOG),
    (features.prepare_features, ref.PREPARE_FEATURES_SQL, CATALOG),
    (recommendations.catalogue_neighbours, ref.CATALOGUE_NEIGHBOURS_SQL, CATALOG),
    (recommendations.recommend_knn_scaled, ref.RECOMMEND_KNN_SCALED_SQL, CATALOG + ["playlists"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, tables, scale):
    data_dir = f"{data_root}/{scale}"
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir, sql, tables)
    assert same_rows(got, want), diff_rows(got, want)
