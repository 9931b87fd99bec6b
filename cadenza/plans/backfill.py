"""Builds the catalogue from nothing out of the whole stored crawl history.

The result is that of one load per day, each on top of the tables that the day before left. As
loads never delete, a parent is stored on a day exactly if a row of it was kept on that day or
before. So each table takes one pass over all days instead of one load per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza import schemas
from cadenza.operators import ingest as ing
from cadenza.operators.joins import CATALOG_FOREIGN_KEYS
from cadenza.operators.upsert import LATEST_ORDER, latest_per_key
from cadenza.session import new_work_dir
from cadenza.sources import responses as resp
from cadenza.sources.tables import read_table

NORMALIZED = {
    "artists": lambda decoded: ing.normalize_artists(decoded).withColumn("pos", F.lit(0)),
    "albums": ing.normalize_albums,
    "tracks": ing.normalize_tracks,
    "audio_features": ing.normalize_audio_features,
}


def _missing_parent(rows: DataFrame, table: str, since: dict[str, DataFrame]) -> DataFrame:
    """Adds ``reason``: the first key of a row that names no parent stored by its day, else NULL.

    A track may have no album; every other key must be there.
    """
    reasons = []
    for child, fk, parent, why in CATALOG_FOREIGN_KEYS:
        if child == table:
            days = since[parent].select(F.col("id").alias(f"{why}_id"), F.col("since").alias(f"{why}_since"))
            rows = rows.join(days, F.col(fk) == F.col(f"{why}_id"), "left")
            stored = F.coalesce(F.col(f"{why}_since") <= F.col("crawl_date"), F.lit(fk == "album_id") & F.col(fk).isNull())
            reasons.append(F.when(~stored, F.lit(why)))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    return rows.select("crawl_date", *schemas.CATALOG[table].fieldNames(), reason.alias("reason"))


def backfill_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the crawl history day by day (UTC) into new tables; report each day and table.

    ``<out_dir>/<table>`` holds a table as it stands after the last day, and
    ``<out_dir>/quarantine/<table>`` the rows left out, with their day and reason. Of a day's rows
    with one id the latest counts.
    """
    out_dir = out_dir or new_work_dir(spark, "backfill")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    decoded = written(resp.decode_responses(read_table(spark, data_dir, "api_responses")), "decoded")
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp("fetched_at", zone)).alias("crawl_date")
    since, dates, counts = {}, [], []
    for name in schemas.CATALOG_ORDER:
        columns = schemas.CATALOG[name].fieldNames()
        rows = NORMALIZED[name](decoded).select("*", day)
        dates.append(rows.select("crawl_date"))
        latest = latest_per_key(rows, columns, LATEST_ORDER, within=["crawl_date"])
        judged = written(_missing_parent(latest, name, since), f"days/{name}")
        kept = judged.filter("reason IS NULL")
        since[name] = kept.groupBy("id").agg(F.min("crawl_date").alias("since"))
        latest_per_key(kept, columns, ["crawl_date"]).write.parquet(f"{out_dir}/{name}")
        judged.filter("reason IS NOT NULL").write.parquet(f"{out_dir}/quarantine/{name}")
        first, table = since[name].select(F.col("since").alias("crawl_date"), F.lit(1).alias("new")), F.lit(name).alias("table_name")
        counts.append(judged.select("crawl_date", F.col("reason").isNull().cast("int").alias("kept"), F.lit(0).alias("new"))
                      .unionByName(first.withColumn("kept", F.lit(None).cast("int")))
                      .groupBy("crawl_date", table)
                      .agg(F.sum("new").alias("inserted"), (F.sum("kept") - F.sum("new")).alias("updated"),
                           F.count_if(F.col("kept") == 0).alias("quarantined")))
    every = reduce(DataFrame.unionByName, dates).distinct().select(
        "crawl_date", F.explode(F.array(*map(F.lit, schemas.CATALOG_ORDER))).alias("table_name"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    days = every.join(reduce(DataFrame.unionByName, counts), ["crawl_date", "table_name"], "left").select(
        "crawl_date", "table_name", number("inserted"), number("updated"), number("quarantined"))
    so_far = Window.partitionBy("table_name").orderBy("crawl_date")
    return days.withColumn("rows_after", F.sum("inserted").over(so_far))
