"""Feature preparation: mean imputation, vector assembly, min-max scaling and z-scores.

Column statistics are aggregated once, when a job is set up, and enter the plan as constants; the
row-level work is a plain projection that stays in whole-stage code generation. Vectors are ``array<double>`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stats(df: DataFrame, exprs: dict[str, object]):
    """Named aggregates of ``df`` from one pass, as constants for any projection."""
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return {k: F.lit(row[k]) if row[k] is not None else F.lit(None).cast("double") for k in exprs}


def imputed_stats(df: DataFrame, features: list[str]):
    """Constants with, per feature c, the statistics of imputed_c from a single pass.

    Filling NULLs with the mean leaves the mean, the minimum, the maximum and the sum of
    squared deviations unchanged; only the row count grows. So the sample deviation of
    imputed_c is sqrt(var_samp(c) * (n_c - 1) / (n - 1)), with n_c the non-NULL count of c
    and n the row count, and no second pass over imputed values is needed.
    """
    exprs = {"__n": F.count(F.lit(1))}
    for c in features:
        x = F.col(c).cast("double")
        exprs.update({f"mean_{c}": F.avg(x), f"lo_{c}": F.min(x), f"hi_{c}": F.max(x),
                      f"var_{c}": F.var_samp(x), f"cnt_{c}": F.count(x)})
    return _stats(df, exprs)


def imputed_sd(st, c: str):
    n, nc = st["__n"], st[f"cnt_{c}"]
    ss = F.when(nc >= 2, st[f"var_{c}"] * (nc - 1)).when(nc == 1, F.lit(0.0))
    return F.when(n >= 2, F.sqrt(ss / (n - 1)))


def imputed_columns(df: DataFrame, features: list[str], st=None) -> dict[str, object]:
    """imputed_c: c as double, NULL replaced by the mean of c's non-NULL values (stays NULL if none)."""
    st = st if st is not None else imputed_stats(df, features)
    return {c: F.coalesce(F.col(c).cast("double"), st[f"mean_{c}"]) for c in features}


def impute_mean(df: DataFrame, features: list[str], keep: list[str] = ("id",)) -> DataFrame:
    imputed = imputed_columns(df, features)
    return df.select(*keep, *[imputed[c].alias(f"imputed_{c}") for c in features])


def feature_moments(df: DataFrame, features: list[str]) -> DataFrame:
    """Mean and sample standard deviation of each imputed feature (one aggregation pass)."""
    st = imputed_stats(df, features)
    return df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), st[f"mean_{c}"].alias("mean"), imputed_sd(st, c).alias("stddev"))
        for c in features])))


def assemble_features(df: DataFrame, features: list[str], keep: list[str] = ("id",)) -> DataFrame:
    imputed = imputed_columns(df, features)
    return df.select(*keep, F.array(*[imputed[c] for c in features]).alias("features"))


def _scaled(x, lo, hi):
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def minmax_columns(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Min-max scaled expressions of plain columns (0.5 for a constant column)."""
    st = _stats(df, {**{f"lo_{c}": F.min(F.col(c).cast("double")) for c in columns},
                     **{f"hi_{c}": F.max(F.col(c).cast("double")) for c in columns}})
    out = {}
    for c in columns:
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        out[c] = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c).cast("double") - lo) / (hi - lo))
    return out


def zscore_columns(df: DataFrame, columns: list[str], constant_value=None) -> dict[str, object]:
    """(x - mean) / sample sd per column; ``constant_value`` where sd is 0 or undefined."""
    st = _stats(df, {**{f"m_{c}": F.avg(F.col(c).cast("double")) for c in columns},
                     **{f"s_{c}": F.stddev_samp(F.col(c).cast("double")) for c in columns}})
    out = {}
    for c in columns:
        sd = st[f"s_{c}"]
        z = F.try_divide(F.col(c).cast("double") - st[f"m_{c}"], F.when(sd != 0, sd))
        out[c] = z if constant_value is None else F.coalesce(z, F.lit(float(constant_value)))
    return out


def zscore_features(df: DataFrame, features: list[str], keep: list[str] = ("id",)) -> DataFrame:
    """zscore_c = (imputed_c - mean) / sample sd of imputed_c; NULL when that sd is 0 or undefined."""
    st = imputed_stats(df, features)
    imputed = imputed_columns(df, features, st)
    return df.select(*keep, *[_z(imputed[c], st, c).alias(f"zscore_{c}") for c in features])


def _z(x, st, c: str):
    sd = imputed_sd(st, c)
    return F.try_divide(x - st[f"mean_{c}"], F.when(sd != 0, sd))


def prepare_features(df: DataFrame, features: list[str], keep: list[str] = ("id",)) -> DataFrame:
    """Impute, assemble, min-max scale and standardise ``features``: one statistics pass, one projection."""
    st = imputed_stats(df, features)
    imputed = imputed_columns(df, features, st)
    return df.select(
        *keep,
        *[imputed[c].alias(f"imputed_{c}") for c in features],
        F.array(*[imputed[c] for c in features]).alias("features"),
        F.array(*[_scaled(imputed[c], st[f"lo_{c}"], st[f"hi_{c}"]) for c in features]).alias("scaled_features"),
        *[_z(imputed[c], st, c).alias(f"zscore_{c}") for c in features])
