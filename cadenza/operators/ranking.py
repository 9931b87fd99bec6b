"""Ranks and running totals inside groups without sending a whole group to one task.

A window partitioned by a group key sorts the entire group in one task; when one key
holds a large share of the rows (one artist credited on a tenth of all tracks, one
column of a wide table) that task becomes the bottleneck. Here the rows are instead
range-partitioned on (group, order), running totals are computed inside each range
partition, and each partition's per-group totals are turned into offsets with a small
second aggregation. Only (partition, group) totals cross the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(df: DataFrame, group_cols: list[str], order_cols: list[str], weight: str | None = None,
                  out: str = "running", num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 per row if None) over earlier rows of the group, this row included.

    ``order_cols`` must order rows uniquely within a group. The intermediate partitioned
    result is checkpointed to the shared checkpoint folder, so the partition numbers used
    for the offsets are fixed and lineage is cut.
    """
    spark = df.sparkSession
    from cadenza.session import shared_dir

    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    ranged = (df.withColumn("__w", w)
              .repartitionByRange(n, *group_cols, *order_cols)
              .withColumn("__pid", F.spark_partition_id()))
    local_w = Window.partitionBy("__pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum("__w").over(local_w)).checkpoint(eager=True)
    totals = local.groupBy("__pid", *group_cols).agg(F.sum("__w").alias("__part"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__part").over(before), F.lit(0))).drop("__part")
    return (local.join(offsets, ["__pid", *group_cols], "inner")
            .withColumn(out, F.col("__offset") + F.col("__local"))
            .drop("__pid", "__local", "__offset", "__w"))


def row_number_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "rn") -> DataFrame:
    """1-based row number inside each group, ordered by ``order_cols`` (which must be unique per group)."""
    return running_total(df, group_cols, order_cols, None, out)
