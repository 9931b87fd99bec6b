"""Physical plans: filters and column pruning reach the Parquet scan; no row-at-a-time Python."""

import contextlib
import io

import pytest

from cadenza.plans import analysis, features, ingest, recommendations


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(analysis.artist_track_stats(spark, sf001))
    assert "ReadSchema: struct<id:string,artist_id:string,popularity:int>" in p
    assert "ReadSchema: struct<id:string,name:string>" in p
    assert "IsNotNull(artist_id)" in p


def test_status_filter_is_pushed_down(spark, sf001):
    p = plan(ingest.decode_responses(spark, sf001))
    assert "EqualTo(status,200)" in p


@pytest.mark.parametrize("job", [analysis.describe_numeric, analysis.describe_categorical, analysis.correlation_matrix,
                                 analysis.feature_histograms, features.prepare_features, ingest.normalize_tracks,
                                 ingest.lookup_batches, recommendations.track_feature_table,
                                 recommendations.playlist_centroid])
def test_no_python_row_udfs(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_aggregations_are_partial_before_shuffle(spark, sf001):
    p = plan(analysis.artist_track_stats(spark, sf001))
    assert "partial_count" in p or "partial_sum" in p


@pytest.mark.parametrize("job", [recommendations.knn_neighbors, recommendations.cosine_scores,
                                 recommendations.catalogue_neighbours, recommendations.approx_catalogue_neighbours,
                                 analysis.describe_numeric, ingest.lookup_batches])
def test_no_cross_joins(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
