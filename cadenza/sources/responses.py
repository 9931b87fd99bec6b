"""Stored API responses: one row per HTTP attempt, retries sharing a request id.

A request is decoded from its first successful attempt; requests that never succeeded
(rate-limited three times, 404, 500) are kept as a side table of rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ["request_id", "response_id", "endpoint", "request_key", "attempt", "fetched_at", "body"]


def decode_responses(responses: DataFrame) -> DataFrame:
    """Per request with a status-200 row: that row with the lowest attempt (then smallest response_id).

    Rows stored twice verbatim collapse naturally (the same row wins either way). The
    choice is a ``min_by`` aggregate, so each task keeps one candidate per request.
    """
    ok = responses.filter(F.col("status") == 200)
    best = ok.groupBy("request_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in RESPONSE_COLUMNS if c != "request_id"]),
                 F.struct("attempt", "response_id")).alias("r"))
    return best.select("request_id", *[F.col(f"r.{c}").alias(c) for c in RESPONSE_COLUMNS if c != "request_id"])


def response_rejects(responses: DataFrame) -> DataFrame:
    """Requests with no status-200 row: distinct attempts and the status of the last one."""
    per = responses.groupBy("request_id").agg(
        F.max((F.col("status") == 200).cast("int")).alias("__ok"),
        F.count_distinct("response_id").cast("int").alias("attempts"),
        F.max_by(F.struct("endpoint", "request_key", "status"), F.struct("attempt", "response_id")).alias("last"))
    return per.filter(F.col("__ok") == 0).select(
        "request_id", F.col("last.endpoint").alias("endpoint"), F.col("last.request_key").alias("request_key"),
        "attempts", F.col("last.status").alias("last_status"))


def latest_per_request_key(decoded: DataFrame) -> DataFrame:
    """Per (endpoint, request_key): the decoded response fetched last (then largest response_id)."""
    best = decoded.groupBy("endpoint", "request_key").agg(
        F.max_by(F.struct(*[F.col(c) for c in RESPONSE_COLUMNS if c not in ("endpoint", "request_key")]),
                 F.struct("fetched_at", "response_id")).alias("r"))
    return best.select("endpoint", "request_key",
                       *[F.col(f"r.{c}").alias(c) for c in RESPONSE_COLUMNS if c not in ("endpoint", "request_key")])
