"""Streams restart from their checkpoints without losing or repeating rows."""

from pyspark.sql import functions as F

from cadenza.sources.responses import decode_responses, response_rejects
from cadenza.sources.tables import read_table
from cadenza.operators.ingest import normalize_tracks
from cadenza.operators.upsert import LATEST_ORDER, latest_per_key, upsert_by_key
from cadenza.schemas import TRACKS
from cadenza.streaming import responses as st


def _land(spark, responses, folder, name, cond):
    responses.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging_{name}")
    # Land the part file under a name the stream's file filter matches.
    files = [f for f in spark.read.parquet(f"{folder}/_staging_{name}").inputFiles()]
    import shutil
    from pathlib import Path
    for i, f in enumerate(files):
        shutil.copy(f.replace("file://", ""), Path(folder) / f"api_responses-{name}-{i}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_decode_stream_restarts_without_loss_or_repeats(spark, sf001, tmp_path):
    responses = read_table(spark, sf001, "api_responses")
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    cut = responses.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    _land(spark, responses, src, "a", F.col("response_id") <= cut)
    for q in st.start_decode_stream(spark, f"{src}/api_responses-*.parquet", out):
        q.processAllAvailable()
        q.stop()
    # More responses land (including verbatim repeats of earlier rows), then the stream restarts.
    _land(spark, responses, src, "b", F.col("response_id") > cut - 5)
    for q in st.start_decode_stream(spark, f"{src}/api_responses-*.parquet", out):
        q.processAllAvailable()
        q.stop()
    got = st.decoded_table(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    assert _rows(got) == _rows(decode_responses(responses))
    assert _rows(st.rejects_table(spark, out)) == _rows(response_rejects(responses))


def test_track_stream_matches_batch_upsert(spark, sf001, tmp_path):
    responses = read_table(spark, sf001, "api_responses")
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, responses, src, "a", F.col("response_id") % 2 == 0)
    q = st.start_track_upsert_stream(spark, f"{src}/api_responses-*.parquet", out)
    q.processAllAvailable()
    q.stop()
    _land(spark, responses, src, "b", F.col("response_id") % 2 == 1)
    q = st.start_track_upsert_stream(spark, f"{src}/api_responses-*.parquet", out)
    q.processAllAvailable()
    q.stop()
    target = read_table(spark, sf001, "tracks")
    got = st.upserted_tracks(spark, target, out)
    batch = latest_per_key(normalize_tracks(decode_responses(responses)), TRACKS.fieldNames(), LATEST_ORDER)
    assert _rows(got) == _rows(upsert_by_key(target, batch))
