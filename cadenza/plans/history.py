"""Jobs over the history of the catalogue: popularity by day, tables at a past moment, and profiles by day."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType
from pyspark.sql.window import Window

from cadenza import schemas
from cadenza.operators.joins import key_violations
from cadenza.operators.ranking import running_total
from cadenza.operators.upsert import value_changes
from cadenza.plans.backfill import backfill_catalog
from cadenza.session import new_work_dir
from cadenza.sources.tables import read_catalog, read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log, each entry once."""
    return read_table(spark, data_dir, "catalog_changes").dropDuplicates(["change_id"])


def daily_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's popularity at the end of every day with a load, and how unusual its change is.

    ``times_usual`` is the size of the change over the mean size of all the artist's changes.
    An artist has a row per day at most, so only the dates themselves are sent to all rows.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    log = _changes(spark, data_dir).withColumn("load_date", F.to_date(F.to_utc_timestamp("loaded_at", zone)))
    days = sorted(r[0] for r in log.select("load_date").distinct().collect())
    own = log.filter("table_name = 'artists'")
    order = F.struct("loaded_at", "change_id")
    moves = own.filter("column_name = 'popularity'").groupBy("id", "load_date").agg(
        F.max_by(F.struct("new_number"), order).alias("last"), F.min_by(F.struct("old_number"), order).alias("before"))
    added = own.filter("column_name = 'id'").groupBy("id").agg(F.min("load_date").alias("since"))
    artists = read_table(spark, data_dir, "artists").select("id", "name", F.col("popularity").cast("double").alias("now"))
    every = artists.join(added, "id", "left").withColumn("load_date", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
    every = every.join(moves, ["id", "load_date"], "left")
    by_day = Window.partitionBy("id").orderBy("load_date")
    # Days before an artist was added have no row, but its first entry still tells the value before.
    latest = F.last("last", ignorenulls=True).over(by_day)
    first = F.first("before", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    popularity = F.when(latest.isNotNull(), latest["new_number"]).when(first.isNotNull(), first["old_number"]).otherwise(F.col("now"))
    rows = every.select("id", "name", "load_date", popularity.alias("popularity"), "since")
    rows = rows.filter("since is null or load_date >= since").drop("since")
    rows = rows.withColumn("change", F.col("popularity") - F.lag("popularity").over(by_day))
    usual = F.avg(F.abs("change")).over(Window.partitionBy("id"))
    return rows.withColumn("times_usual", F.abs("change") / F.nullif(usual, F.lit(0.0)))


def catalog_at(tables: dict[str, DataFrame], log: DataFrame, moment: datetime) -> dict[str, DataFrame]:
    """The catalogue as it was just before ``moment``: later entries of the change log are undone.

    Ids added since are left out. Every other value goes back to what the earliest undone entry replaced.
    """
    undone = log.filter(F.col("loaded_at") >= F.lit(moment))
    first = undone.groupBy("table_name", "id", "column_name").agg(
        F.min_by(F.struct("old_text", "old_number"), F.struct("loaded_at", "change_id")).alias("old"))
    restored = {}
    for name, table in tables.items():
        entries = first.filter((F.col("table_name") == name) & F.col("column_name").isin(table.columns))
        undo = entries.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "old"))).alias("undo"))

        def value(field) -> Column:
            old = F.col("undo")[field.name]
            text = not isinstance(field.dataType, NumericType)
            back = old["old_text"] if text else old["old_number"]
            back = back.try_cast(field.dataType) if isinstance(field.dataType, (BooleanType, NumericType)) else back
            return F.when(F.map_contains_key("undo", F.lit(field.name)), back).otherwise(F.col(field.name)).alias(field.name)

        joined = table.join(undo, "id", "left").withColumn("undo", F.coalesce("undo", F.create_map().cast(undo.schema["undo"].dataType)))
        restored[name] = joined.filter(~F.map_contains_key("undo", F.lit("id"))).select(*map(value, table.schema.fields))
    return restored


def restore_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    moment: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Write the four tables as they were before ``moment`` and list every value that differs from today's.

    ``<out_dir>/<table>`` holds the restored tables and ``<out_dir>/key_violations`` the rows in them that
    break a key rule. The present tables stay as they are.
    """
    out_dir = out_dir or new_work_dir(spark, "restored")
    # Copies of an entry name the same old value, so the log isn't shuffled to drop them.
    present, log = read_catalog(spark, data_dir), read_table(spark, data_dir, "catalog_changes")
    restored = {}
    for name, table in catalog_at(present, log, moment).items():
        table.write.parquet(f"{out_dir}/{name}")
        restored[name] = spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")
    key_violations(restored).write.parquet(f"{out_dir}/key_violations")
    touched = log.filter(F.col("loaded_at") >= F.lit(moment)).select("table_name", "id").distinct()
    parts = []
    for name, table in present.items():
        ids = touched.filter(F.col("table_name") == name).select("id")
        parts.append(value_changes(restored[name], table.join(ids, "id", "left_semi"), name))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "id", "column_name", F.col("new_text").alias("present_text"), F.col("old_text").alias("restored_text"),
        F.col("new_number").alias("present_number"), F.col("old_number").alias("restored_number"))


SUMMARY_KEY = ["table_name", "column_name", "value"]


def summary_changes(days: DataFrame, name: str) -> DataFrame:
    """What each day's load changes in the value counts of a table: ``n`` rows more or fewer, and ``filled`` ones.

    ``days`` has the rows that each ``crawl_date`` stored. A row takes its id's earlier one out of the
    counts. Text and boolean columns have no ``value``; their rows are only counted.
    """
    fields = schemas.CATALOG[name].fields
    row = F.struct(*schemas.CATALOG[name].fieldNames())
    versions = days.select("crawl_date", "id", row.alias("new")).withColumn(
        "old", F.lag("new").over(Window.partitionBy("id").orderBy("crawl_date")))

    def counted(side: str, sign: int) -> Column:
        entries = []
        for f in fields:
            value = F.col(side)[f.name]
            number = value.cast("double") if isinstance(f.dataType, NumericType) else F.lit(None).cast("double")
            entries.append(F.struct(F.lit(f.name).alias("column_name"), number.alias("value"), F.lit(sign).alias("n"),
                                    F.when(value.isNotNull(), sign).otherwise(0).alias("filled")))
        return F.array(*entries)

    entries = F.when(F.col("old").isNull(), counted("new", 1)).otherwise(F.concat(counted("new", 1), counted("old", -1)))
    return (versions.select("crawl_date", F.lit(name).alias("table_name"), F.inline(entries))
            .groupBy("crawl_date", *SUMMARY_KEY).agg(F.sum("n").alias("n"), F.sum("filled").alias("filled")).filter("n <> 0 or filled <> 0"))


def updated_summary(before: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The value counts after a day: those before it and the day's changes, added up."""
    changes = changes.select(*SUMMARY_KEY, "n", "filled")
    every = before.select(changes.columns).unionByName(changes) if before else changes
    return every.groupBy(*SUMMARY_KEY).agg(F.sum("n").alias("n"), F.sum("filled").alias("filled")).filter("n <> 0 or filled <> 0")


def profile_of_summaries(summaries: DataFrame) -> DataFrame:
    """Count of values, mean, bounds and median of every column on every day, from value counts alone."""
    column = ["crawl_date", "table_name", "column_name"]
    stats = summaries.groupBy(*column).agg(
        F.sum("filled").alias("non_null"), (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    ranked = running_total(summaries.filter("value is not null"), column, ["value"], "n", "rank")
    median = ranked.join(stats.select(*column, "non_null"), column).filter(2 * F.col("rank") >= F.col("non_null"))
    return stats.join(median.groupBy(*column).agg(F.min("value").alias("median")), column, "left")


def catalog_profile_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalogue from the crawl history and profile it as it stood after each day's load.

    ``<out_dir>/summaries`` keeps a summary per day: how many rows have each value of each numeric
    column. It follows from the one before and the day's changes, so no load reads the whole
    catalogue again, and values that a load replaces leave the counts. All figures are exact.
    """
    out_dir = out_dir or new_work_dir(spark, "profiles")
    report = backfill_catalog(spark, data_dir, f"{out_dir}/catalog").select("crawl_date", "table_name", "rows_after")
    report.write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    changes = reduce(DataFrame.unionByName, (
        summary_changes(spark.read.parquet(f"{out_dir}/catalog/days/{name}").filter("reason is null"), name) for name in schemas.CATALOG_ORDER))
    changes.repartition("crawl_date").write.partitionBy("crawl_date").parquet(f"{out_dir}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{out_dir}/changes")
    summary = None
    for day in sorted(r[0] for r in report.select("crawl_date").distinct().collect()):
        path = f"{out_dir}/summaries/crawl_date={day}"
        updated_summary(summary, changes.filter(F.col("crawl_date") == F.lit(day))).coalesce(8).write.parquet(path)
        summary = spark.read.schema(changes.drop("crawl_date").schema).parquet(path)
    columns = F.explode(F.from_json(F.element_at(F.create_map(*(F.lit(x) for name in schemas.CATALOG_ORDER for x in (
        name, str(schemas.CATALOG[name].fieldNames()).replace("'", '"')))), F.col("table_name")), "array<string>")).alias("column_name")
    every = report.select("crawl_date", "table_name", F.col("rows_after").alias("row_count"), columns)
    if summary is None:
        found = spark.createDataFrame([], "crawl_date date, table_name string, column_name string, non_null long, mean double, min double, max double, median double")
    else:
        found = profile_of_summaries(spark.read.schema(changes.schema).parquet(f"{out_dir}/summaries"))
    return every.join(found, ["crawl_date", "table_name", "column_name"], "left").select(
        "crawl_date", "table_name", "column_name", "row_count", F.coalesce("non_null", F.lit(0)).alias("non_null"), "mean", "min", "median", "max")
