"""Profiles and statistics of tables.

Every report is one pass (or a few) of partial aggregates: wide ``agg`` calls compute
all columns at once, ``unpivot`` turns the result into one row per column, and only
partial aggregates cross a shuffle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, StringType

from cadenza.functions.binning import bin_edges, bin_index, widened_bounds
from cadenza.operators.clean import numeric_columns
from cadenza.operators.ranking import running_total


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_values(tables: dict[str, DataFrame], columns_of, cast: str) -> DataFrame:
    """One row per (table, column, value) for the chosen columns of every table."""
    parts = []
    for name, df in tables.items():
        cols = columns_of(df)
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast(cast).alias("v")) for c in cols])
        parts.append(df.select(F.inline(pairs)).select(
            F.lit(name).alias("table_name"), F.col("k").alias("column_name"), F.col("v").alias("value")))
    return _union_all(parts)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BooleanType))]


def profile_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, type name, non-NULL count and table row count."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        stack = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                   F.lit(types[c]).alias("data_type"), F.col(c).alias("non_null"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
                                   F.inline(stack)))
    return _union_all(parts).select("table_name", "position", "column_name", "data_type", "non_null", "row_count")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows where the value is NULL (or NaN for floating columns)."""
    parts = []
    for name, df in tables.items():
        exprs = []
        for f in df.schema.fields:
            missing = F.col(f.name).isNull()
            if isinstance(f.dataType, FractionalType):
                missing = missing | F.isnan(f.name)
            exprs.append(F.count_if(missing).alias(f.name))
        counts = df.agg(*exprs)
        stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(stack)))
    return _union_all(parts)


def null_percentages(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: 100 * (rows where it is NULL) / rows; NULL when there are no rows."""
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in features])
    stack = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.try_divide(F.col(c) * 100.0, F.col("__n")).alias("pct_missing"))
                      for c in features])
    return agg.select(F.inline(stack))


def _moments(long_df: DataFrame, keys: list[str]) -> DataFrame:
    return long_df.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))


def exact_quantiles(long_df: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per key group (NULLs ignored).

    The quantile at p is the value at 0-based position p(n - 1) of the sorted values,
    interpolated between neighbours. Values are first reduced to (value, multiplicity);
    positions then come from distributed running totals, so no group is sorted in one task.
    """
    counted = long_df.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__m"))
    ranked = running_total(counted, keys, ["value"], "__m", out="__end")
    n = ranked.groupBy(*keys).agg(F.sum("__m").alias("__n"))
    # Targets: for each p, the 0-based positions floor(pos) and floor(pos) + 1.
    targets = n.select(*keys, "__n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("__q"), (F.lit(p) * (F.col("__n") - 1)).alias("__pos"))
        for p, name in zip(probs, names)])))
    targets = targets.select(*keys, "__q", "__pos", F.inline(F.array(
        F.struct(F.lit(0).alias("__side"), F.floor("__pos").alias("__t")),
        F.struct(F.lit(1).alias("__side"), F.least(F.floor("__pos") + 1, F.col("__n") - 1).alias("__t")))))
    # Each target position is covered by exactly one (value, multiplicity) row: start <= t < end.
    # Join on the group key only (targets are a handful of rows per group), then filter.
    hits = ranked.join(F.broadcast(targets), keys, "inner").filter(
        (F.col("__end") - F.col("__m") <= F.col("__t")) & (F.col("__t") < F.col("__end")))
    picked = hits.groupBy(*keys, "__q", "__pos").agg(
        F.max(F.when(F.col("__side") == 0, F.col("value"))).alias("__lo"),
        F.max(F.when(F.col("__side") == 1, F.col("value"))).alias("__hi"))
    frac = F.col("__pos") - F.floor("__pos")
    picked = picked.withColumn("__qv", F.col("__lo") + frac * (F.col("__hi") - F.col("__lo")))
    return picked.groupBy(*keys).pivot("__q", names).agg(F.first("__qv"))


def describe_numeric(tables: dict[str, DataFrame], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of every integer or floating column.

    ``approximate=True`` takes quartiles from ``percentile_approx`` (bounded memory, rank
    error about 1/accuracy of the count); otherwise they are exact and interpolated.
    """
    keys = ["table_name", "column_name"]
    long_df = _long_values(tables, numeric_columns, "double")
    stats = _moments(long_df, keys)
    names = ["q25", "q50", "q75"]
    if approximate:
        q = long_df.groupBy(*keys).agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"))
        q = q.select(*keys, *[F.col("__q").getItem(i).alias(n) for i, n in enumerate(names)])
    else:
        q = exact_quantiles(long_df, keys, [0.25, 0.5, 0.75], names)
    # A column without values has a row too, with count 0.
    spark = long_df.sparkSession
    named = spark.createDataFrame([(t, c) for t, df in tables.items() for c in numeric_columns(df)],
                                  "table_name string, column_name string")
    return named.join(F.broadcast(stats), keys, "left").join(F.broadcast(q), keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", *names, "max")


def describe_categorical(tables: dict[str, DataFrame]) -> DataFrame:
    """count, unique, top (most frequent; ties by smallest code point order) and freq of text and boolean columns."""
    keys = ["table_name", "column_name"]
    long_df = _long_values(tables, _text_columns, "string")
    freq = long_df.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy(*keys).agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("__top"))
    summary = summary.select(*keys, "count", "unique", F.col("__top.value").alias("top"), F.col("__top.n").alias("freq"))
    # Columns that are entirely NULL still get a row.
    all_cols = _union_all([
        df.sparkSession.createDataFrame([(name, c) for c in _text_columns(df)], "table_name string, column_name string")
        for name, df in tables.items() if _text_columns(df)])
    return all_cols.join(summary, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top", F.col("freq").cast("long").alias("freq"))


def approx_distinct_counts(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column from HyperLogLog sketches.

    Each column is summarised by a mergeable sketch of bounded size (2^lg_k registers),
    so the cost does not grow with the number of distinct values.
    """
    parts = []
    for name, df in tables.items():
        sketches = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(c)
                            for c in df.columns])
        stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"))
                          for c in df.columns])
        parts.append(sketches.select(F.lit(name).alias("table_name"), F.inline(stack)))
    return _union_all(parts)


def feature_histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each column; all bins listed, empty ones with n = 0."""
    bounds = df.agg(*[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")).alias(c)
                      for c in columns])
    bounds = bounds.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c)["lo"].alias("lo"), F.col(c)["hi"].alias("hi"))
        for c in columns]))).filter(F.col("lo").isNotNull())
    lo, hi = widened_bounds(F.col("lo"), F.col("hi"))
    bounds = bounds.select("column_name", lo.alias("lo"), hi.alias("hi"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    # One row per column: a bounded broadcast.
    counted = (values.join(F.broadcast(bounds), "column_name")
               .select("column_name", bin_index(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
               .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    blo, bhi = bin_edges(F.col("bin"), F.col("lo"), F.col("hi"), bins)
    return grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "bin", blo.alias("bin_lo"), bhi.alias("bin_hi"), F.coalesce("n", F.lit(0)).alias("n"))


def _varies(x: str, other: str):
    """True when ``x`` takes more than one value over rows where both columns are present."""
    both = F.col(x).isNotNull() & F.col(other).isNotNull()
    return F.max(F.when(both, F.col(x))) > F.min(F.when(both, F.col(x)))


def pearson(a: str, b: str):
    """Pearson r over rows where both are non-NULL; NULL if fewer than two or either is constant there."""
    r = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return F.when(_varies(a, b) & _varies(b, a), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, each over its pairwise-complete rows.

    Each task sums the moments of all pairs with matrix products over Arrow batches, on values
    less their column's mean for accuracy, and sends one row per pair. r is NULL if a column
    is constant over the pair's rows, and 1 for a column with itself.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = np.array([m or 0.0 for m in rows.agg(*[F.avg(c) for c in columns]).first()])
    size = len(columns)
    sums, lows, highs = ["n", "a", "b", "aa", "bb", "ab"], ["a_low", "b_low"], ["a_high", "b_high"]

    def moments(batches):
        total, low, high = np.zeros((6, size, size)), np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - means
            there = ~np.isnan(x)
            x, here = np.where(there, x, 0.0), there.astype(float)
            one, square = x.T @ here, (x * x).T @ here
            total += [here.T @ here, one, one.T, square, square.T, x.T @ x]
            for j in range(size):
                both = there & there[:, j:j + 1]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        values = [*total, low, low.T, high, high.T]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), *(pa.array(v.ravel()) for v in values)],
                                         ["pair", *sums, *lows, *highs])

    schema = "pair long, " + ", ".join(f"{c} double" for c in [*sums, *lows, *highs])
    found = rows.mapInArrow(moments, schema).groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs])
    r = F.expr("try_divide(n * ab - a * b, sqrt(greatest(n * aa - a * a, 0)) * sqrt(greatest(n * bb - b * b, 0)))")
    r = F.when(F.col("col_a") == F.col("col_b"), 1.0).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    names = df.sparkSession.createDataFrame(
        [(i * size + j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)], "pair long, col_a string, col_b string")
    return names.join(found, "pair", "left").select(
        "col_a", "col_b", F.when((F.col("a_low") < F.col("a_high")) & (F.col("b_low") < F.col("b_high")), r).alias("r"))


def count_by_year(dates: DataFrame, date_col: str) -> DataFrame:
    """Rows per year of ``date_col``; NULL dates are left out."""
    return (dates.filter(F.col(date_col).isNotNull())
            .groupBy(F.year(date_col).alias("release_year"))
            .agg(F.count(F.lit(1)).alias("albums")))


def artist_track_stats(tracks: DataFrame, artists: DataFrame, by: str = "name") -> DataFrame:
    """Per artist name (``by='name'``) or id (``by='id'``): number of songs and mean track popularity.

    Tracks are first reduced to one row per artist id (partial aggregation absorbs the hot
    artist), so the join with artists moves one row per artist instead of one per track.
    """
    per_artist = tracks.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count("id").alias("__songs"), F.sum("popularity").alias("__pop_sum"),
        F.count("popularity").alias("__pop_n"))
    joined = per_artist.join(artists.select(F.col("id").alias("artist_id"), "name"), "artist_id", "inner")
    if by == "id":
        grouped = joined.groupBy("artist_id").agg(
            F.first("name").alias("name"), F.sum("__songs").alias("num_songs"),
            F.sum("__pop_sum").alias("__s"), F.sum("__pop_n").alias("__c"))
        lead = ["artist_id", "name"]
    else:
        grouped = joined.filter(F.col("name").isNotNull()).groupBy("name").agg(
            F.sum("__songs").alias("num_songs"), F.sum("__pop_sum").alias("__s"), F.sum("__pop_n").alias("__c"))
        lead = ["name"]
    return grouped.select(*lead, F.col("num_songs").cast("long").alias("num_songs"),
                          F.try_divide(F.col("__s").cast("double"), F.col("__c")).alias("avg_popularity"))


def correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: r and the number of rows where both values are present."""
    return df.agg(pearson(a, b).alias("r"),
                  F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias("n_artists"))


def density_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of (x, y) points on a bins x bins equal-width grid; only non-empty cells."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    b = pts.agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"), F.max("y").alias("yh"))
    xl, xh = widened_bounds(F.col("xl"), F.col("xh"))
    yl, yh = widened_bounds(F.col("yl"), F.col("yh"))
    # The bounds are a single row, read as a scalar subquery.
    bounds = b.select(F.struct(xl.alias("xl"), xh.alias("xh"), yl.alias("yl"), yh.alias("yh"))).scalar()
    xb = bin_index(F.col("x"), bounds["xl"], bounds["xh"], bins)
    yb = bin_index(F.col("y"), bounds["yl"], bounds["yh"], bins)
    cells = pts.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))
    x_lo, x_hi = bin_edges(F.col("x_bin"), bounds["xl"], bounds["xh"], bins)
    y_lo, y_hi = bin_edges(F.col("y_bin"), bounds["yl"], bounds["yh"], bins)
    return cells.select("x_bin", "y_bin", x_lo.alias("x_lo"), x_hi.alias("x_hi"), y_lo.alias("y_lo"),
                        y_hi.alias("y_hi"), "n")
