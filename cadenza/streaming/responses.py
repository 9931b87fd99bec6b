"""Streams over stored API responses as they land.

State lives in Spark's checkpointed state store (one entry per request id or track id),
so a restarted query continues from its last committed micro-batch without losing or
re-applying rows. Each micro-batch writes only the keys it changed, into a folder named
by its batch id and attempt; a batch that runs again after a failure adds the same rows once
more, which readers merge. The current table is the newest version of every key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza import schemas
from cadenza.operators.upsert import LATEST_ORDER
from cadenza.sources.responses import decode_responses

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def response_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stored responses as a stream; ``source`` is a glob pattern of Parquet files or of folders with such files."""
    return (spark.readStream.schema(schemas.API_RESPONSES).option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def _write_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{path}/batch={batch_id}/run={uuid.uuid4().hex[:12]}")
    return write


def start_decode_stream(spark: SparkSession, source: str, out_dir: str) -> list[StreamingQuery]:
    """Start the decoding streams: successful responses, and failed attempts to a side table.

    Each micro-batch keeps one success per request. ``decoded_table`` picks the first of a
    request's successes from all batches, so no response has to stay in the state store.
    Returns the two running queries (successes, failures).
    """
    stream = response_stream(spark, source)
    versions = _write_versions(f"{out_dir}/decoded")
    q1 = (stream.filter(F.col("status") == 200).writeStream
          .foreachBatch(lambda batch, batch_id: versions(decode_responses(batch), batch_id))
          .option("checkpointLocation", f"{out_dir}/_checkpoints/decoded").start())
    failures = stream.filter(F.col("status") != 200).select("request_id", "response_id", "endpoint", "request_key",
                                                             "attempt", "status", "fetched_at")
    q2 = (failures.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/failures")
          .option("checkpointLocation", f"{out_dir}/_checkpoints/failures").start())
    return [q1, q2]


def current_versions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest written version of every key (versions are folders ``batch=<id>``)."""
    versions = spark.read.parquet(path)
    cols = [c for c in versions.columns if c not in (key, "batch", "run")]
    best = versions.groupBy(key).agg(F.max_by(F.struct(*cols), "batch").alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def decoded_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return decode_responses(spark.read.parquet(f"{out_dir}/decoded").withColumn("status", F.lit(200)))


def rejects_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Failed requests that have not (yet) succeeded: attempts and last status."""
    failures = spark.read.parquet(f"{out_dir}/failures")
    decoded = decoded_table(spark, out_dir).select("request_id")
    per = failures.groupBy("request_id").agg(
        F.count_distinct("response_id").cast("int").alias("attempts"),
        F.max_by(F.struct("endpoint", "request_key", "status"), F.struct("attempt", "response_id")).alias("last"))
    return per.join(decoded, "request_id", "left_anti").select(
        "request_id", F.col("last.endpoint").alias("endpoint"), F.col("last.request_key").alias("request_key"),
        "attempts", F.col("last.status").alias("last_status"))


def start_track_upsert_stream(spark: SparkSession, source: str, out_dir: str) -> StreamingQuery:
    """Keep the latest version of every track seen in successful 'tracks' responses."""
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    stream = response_stream(spark, source)
    rows = (stream.filter((F.col("status") == 200) & (F.col("endpoint") == "tracks"))
            .select("fetched_at", "response_id",
                    F.posexplode(F.from_json("body", schemas.TRACKS_BODY)["tracks"]).alias("pos", "t"))
            .filter(F.col("t").isNotNull() & F.col("t.id").isNotNull()))
    tracks = rows.select(
        "fetched_at", "response_id", "pos", F.col("t.id").alias("id"),
        F.get(F.col("t.artists"), 0)["id"].alias("artist_id"), F.col("t.album.id").alias("album_id"),
        "t.disc_number", "t.explicit", "t.name", F.col("t.external_urls.site").alias("external_urls"),
        "t.track_number", "t.popularity", "t.duration_ms")
    cols = [c for c in schemas.TRACKS.fieldNames() if c != "id"]
    latest = tracks.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct(*LATEST_ORDER)).alias("r"))
    latest = latest.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])
    return (latest.writeStream.outputMode("update").foreachBatch(_write_versions(f"{out_dir}/tracks"))
            .option("checkpointLocation", f"{out_dir}/_checkpoints/tracks").start())


def upserted_tracks(spark: SparkSession, target: DataFrame, out_dir: str) -> DataFrame:
    """The target table with every streamed track id replaced by its latest version."""
    updates = current_versions(spark, f"{out_dir}/tracks", "id").select(*target.columns)
    return target.join(updates.select("id"), "id", "left_anti").unionByName(updates)
