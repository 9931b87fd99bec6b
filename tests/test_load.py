"""The daily load: counts add up, reloading changes nothing, resuming after a stop gives the same tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.plans import ingest
from cadenza.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_writing_jobs_keep_what_they_return(spark, sf0001, tmp_path):
    before = _rows(read_table(spark, sf0001, "tracks"))
    for name, job in (("albums", ingest.upsert_albums), ("tracks", ingest.upsert_tracks)):
        new = _rows(job(spark, sf0001, str(tmp_path / name)))
        assert _rows(spark.read.parquet(str(tmp_path / name / name))) == new
        assert "reason" in spark.read.parquet(str(tmp_path / name / "quarantine" / name)).columns
    rejects = _rows(ingest.response_rejects(spark, sf0001, str(tmp_path)))
    assert _rows(spark.read.parquet(str(tmp_path / "rejects"))) == rejects
    batch = _rows(ingest.latest_record_per_id(spark, sf0001))
    table = str(tmp_path / "own")
    spark.createDataFrame([], schemas.TRACKS).write.parquet(table)
    assert _rows(ingest.append_batch(spark, sf0001, table)) == batch
    assert len(ingest.append_batch(spark, sf0001, table).collect()) == 2 * len(batch)
    assert _rows(read_table(spark, sf0001, "tracks")) == before


def test_seeds_found_under_another_name(spark, sf001, tmp_path):
    body = lambda name: '{"artists":{"items":[{"id":"x","name":%s}]}}' % name
    names = [("Été ", '"e\\u0301t\\u00e9"'), ("Ete", '"Été"'), ("a b", '"ab"'), ("A", "null"), (" q", '"Q"')]
    rows = [(i, i, "search", seed, 1, 200, datetime(2024, 1, 1), body(name)) for i, (seed, name) in enumerate(names)]
    spark.createDataFrame(rows, schemas.API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    assert [r.request_id for r in ingest.misidentified_seeds(spark, str(tmp_path)).orderBy("request_id").collect()] == [1, 2, 3]


def test_normalize_albums_assigns_latest_listing(spark, sf001):
    albums = ingest.normalize_albums(spark, sf001)
    assert albums.filter(F.col("id").isNull()).count() == 0
    # Every crawled album with a listing carries an artist that listed it.
    decoded = ingest.decode_responses(spark, sf001)
    listed = decoded.filter(F.col("endpoint") == "artist_albums").select(
        F.col("request_key").alias("artist_id"),
        F.explode(F.from_json("body", "items array<struct<id:string>>")["items"]).alias("it")).select(
        "artist_id", F.col("it.id").alias("id"))
    with_artist = albums.filter(F.col("artist_id").isNotNull()).select("id", "artist_id")
    assert with_artist.join(listed, ["id", "artist_id"], "left_anti").count() == 0


def test_replay_ends_at_upsert(spark, sf001):
    days = ingest.replay_crawl_days(spark, sf001).orderBy("crawl_date").collect()
    final = ingest.upsert_artists(spark, sf001).count()
    assert days[-1].rows_after == final
    assert all(a.rows_after <= b.rows_after for a, b in zip(days, days[1:]))
