"""Ingest jobs over stored API responses, seed files and the stored catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.text import plain_name
from cadenza.operators import ingest as ing
from cadenza.operators import upsert as up
from cadenza.operators.clean import project_columns
from cadenza.session import new_work_dir
from cadenza.sources import responses as resp
from cadenza.sources.tables import read_table

ARTIST_COLUMNS = schemas.ARTISTS.fieldNames()
ALBUM_COLUMNS = schemas.ALBUMS.fieldNames()
TRACK_COLUMNS = schemas.TRACKS.fieldNames()
FEATURE_COLUMNS = schemas.AUDIO_FEATURES.fieldNames()


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return resp.decode_responses(read_table(spark, data_dir, "api_responses"))


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First successful response of every stored request."""
    return _decoded(spark, data_dir)


def _written(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to the new folder ``path`` and return what it holds."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def response_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests that never succeeded, kept as the side table ``<out_dir>/rejects``."""
    rejects = resp.response_rejects(read_table(spark, data_dir, "api_responses"))
    return _written(rejects, f"{out_dir or new_work_dir(spark, 'responses')}/rejects")


def seed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.seed_names(read_table(spark, data_dir, "seed_lines"))


def seed_slice(spark: SparkSession, data_dir: str, start: int = 500, end: int = 650) -> DataFrame:
    """Seeds at positions [start, end) of the seed list; evaluating it fails when out of range."""
    return ing.slice_range(seed_names(spark, data_dir), "seed_pos", start, end)


def unmatched_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.unmatched_seeds(seed_names(spark, data_dir), _decoded(spark, data_dir))


def normalize_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.normalize_artists(_decoded(spark, data_dir)).drop("response_id")


def misidentified_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist searches whose hit has another name; case, outer white space and Unicode form don't matter."""
    found = normalize_artists(spark, data_dir)
    return found.filter(~F.coalesce(plain_name("name") == plain_name("seed_name"), F.lit(False))).select(
        "request_id", "seed_name", "id", "name")


def normalize_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.normalize_albums(_decoded(spark, data_dir)).drop("response_id")


def normalize_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.normalize_tracks(_decoded(spark, data_dir)).drop("response_id")


def normalize_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.normalize_audio_features(_decoded(spark, data_dir)).drop("response_id")


def expand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = resp.latest_per_request_key(_decoded(spark, data_dir))
    return ing.expand_catalog(seed_names(spark, data_dir), latest)


def cap_albums_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.cap_albums_tracks(read_table(spark, data_dir, "albums"), read_table(spark, data_dir, "tracks"))


def lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.lookup_batches(read_table(spark, data_dir, "albums"), read_table(spark, data_dir, "tracks"))


# --- batches: one row per id, the latest fetched version winning ----------------------

def artist_batch(decoded: DataFrame) -> DataFrame:
    rows = ing.normalize_artists(decoded).withColumn("pos", F.lit(0))
    return up.latest_per_key(rows, ARTIST_COLUMNS, up.LATEST_ORDER)


def album_batch(decoded: DataFrame) -> DataFrame:
    return up.latest_per_key(ing.normalize_albums(decoded), ALBUM_COLUMNS, up.LATEST_ORDER)


def track_batch(decoded: DataFrame) -> DataFrame:
    return up.latest_per_key(ing.normalize_tracks(decoded), TRACK_COLUMNS, up.LATEST_ORDER)


def feature_batch(decoded: DataFrame) -> DataFrame:
    return up.latest_per_key(ing.normalize_audio_features(decoded), FEATURE_COLUMNS, up.LATEST_ORDER)


def latest_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's normalized tracks reduced to the latest fetched version per id."""
    return track_batch(_decoded(spark, data_dir))


def plan_missing_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that would close the gaps between the stored tables."""
    return ing.missing_lookups(*(read_table(spark, data_dir, t) for t in ("albums", "tracks", "audio_features")))


def plan_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for the albums and tracks beyond the first page of each crawled list."""
    return ing.next_pages(resp.latest_per_request_key(_decoded(spark, data_dir)))


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value that today's load changes, and every id that it adds."""
    before = _before(spark, data_dir)
    kept = {name: batch for name, (_, batch, _) in checked_batches(_decoded(spark, data_dir), before).items()}
    return reduce(DataFrame.unionByName, [up.value_changes(before[name], kept[name], name) for name in kept])


def append_batch(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append today's tracks to the stored table ``table``, without key checks; its files stay as they are.

    Without ``table`` a new one is made from the stored tracks.
    """
    if table is None:
        table = f"{new_work_dir(spark, 'append')}/tracks"
        read_table(spark, data_dir, "tracks").write.parquet(table)
    project_columns(track_batch(_decoded(spark, data_dir)), TRACK_COLUMNS).write.mode("append").parquet(table)
    return spark.read.parquet(table)


# --- key-checked upserts ---------------------------------------------------------------

def checked_batches(decoded: DataFrame, before: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """Per table: (new table, kept batch, quarantined batch rows), each parent checked after its upsert."""
    out = {}
    artists_batch = artist_batch(decoded)
    new_artists = up.upsert_by_key(before["artists"], artists_batch)
    out["artists"] = (new_artists, artists_batch, artists_batch.limit(0).withColumn("reason", F.lit(None).cast("string")))
    kept, bad = up.keep_with_parents(album_batch(decoded), [("artist_id", new_artists, False, "missing_artist")])
    new_albums = up.upsert_by_key(before["albums"], kept)
    out["albums"] = (new_albums, kept, bad)
    kept, bad = up.keep_with_parents(track_batch(decoded), [
        ("artist_id", new_artists, False, "missing_artist"), ("album_id", new_albums, True, "missing_album")])
    new_tracks = up.upsert_by_key(before["tracks"], kept)
    out["tracks"] = (new_tracks, kept, bad)
    kept, bad = up.keep_with_parents(feature_batch(decoded), [("id", new_tracks, False, "missing_track")])
    out["audio_features"] = (up.upsert_by_key(before["audio_features"], kept), kept, bad)
    return out


def _before(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in schemas.CATALOG_ORDER}


def _upserted(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Write the new version of a table to ``<out_dir>/<name>``, and batch rows without a parent to ``quarantine``."""
    out_dir = out_dir or new_work_dir(spark, "upsert")
    new, _, quarantined = checked_batches(_decoded(spark, data_dir), _before(spark, data_dir))[name]
    if name != "artists":
        quarantined.write.parquet(f"{out_dir}/quarantine/{name}")
    return _written(new, f"{out_dir}/{name}")


def upsert_artists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upserted(spark, data_dir, "artists", out_dir)


def upsert_albums(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upserted(spark, data_dir, "albums", out_dir)


def upsert_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upserted(spark, data_dir, "tracks", out_dir)


def upsert_audio_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _upserted(spark, data_dir, "audio_features", out_dir)


def fk_filter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normalized track rows whose first artist exists after today's artist upsert."""
    decoded = _decoded(spark, data_dir)
    new_artists = checked_batches(decoded, _before(spark, data_dir))["artists"][0]
    rows = ing.normalize_tracks(decoded).drop("response_id")
    return up.fk_semi_join(rows, new_artists, "artist_id")


def fk_filter_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normalized audio-feature rows whose track exists after today's track upsert."""
    decoded = _decoded(spark, data_dir)
    new_tracks = checked_batches(decoded, _before(spark, data_dir))["tracks"][0]
    rows = ing.normalize_audio_features(decoded).drop("response_id")
    return up.fk_semi_join(rows, new_tracks, "id")


def replay_crawl_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist batches applied day by day (UTC date of fetch): table size, inserts and updates per day.

    Instead of looping over days, each batch id is tagged with the first day it appears;
    day d inserts the ids first seen on d that the stored table lacks, updates the rest,
    and the table size after d is the stored size plus all inserts up to d.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    rows = ing.normalize_artists(_decoded(spark, data_dir)).filter(F.col("id").isNotNull())
    day = F.to_date(F.to_utc_timestamp(F.col("fetched_at"), tz))
    per_day = rows.select(day.alias("crawl_date"), "id").distinct()
    stored = read_table(spark, data_dir, "artists")
    stored_ids = stored.select("id").distinct().withColumn("__stored", F.lit(True))
    first = per_day.groupBy("id").agg(F.min("crawl_date").alias("__first"))
    tagged = per_day.join(first, "id").join(stored_ids, "id", "left")
    new_today = (F.col("crawl_date") == F.col("__first")) & F.col("__stored").isNull()
    daily = tagged.groupBy("crawl_date").agg(
        F.count_if(new_today).alias("inserted"), F.count_if(~new_today).alias("updated"))
    from cadenza.operators.ranking import running_total

    base = stored.agg(F.count(F.lit(1)).alias("n")).scalar()
    cum = running_total(daily.withColumn("__all", F.lit(0)), ["__all"], ["crawl_date"], "inserted", out="__cum")
    return cum.select("crawl_date", (base + F.col("__cum")).alias("rows_after"), "inserted", "updated")
