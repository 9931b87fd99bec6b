"""Keyed loads: latest row per key, upsert, append and foreign-key filters.

A keyed table is replaced, never updated in place: the new version is
``target LEFT ANTI JOIN batch keys UNION batch`` and is written to a new location. Applying
the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cadenza.operators.joins import fk_semi_join


def latest_per_key(batch: DataFrame, columns: list[str], order: list[str], key: str = "id",
                   within: list[str] = ()) -> DataFrame:
    """One row per non-NULL key: the row with the largest ``order`` tuple, all its values (NULLs included).

    With columns in ``within``, one row per key for each of their values.
    """
    best = batch.filter(F.col(key).isNotNull()).groupBy(*within, key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c != key]), F.struct(*order)).alias("r"))
    return best.select(*within, key, *[F.col(f"r.{c}").alias(c) for c in columns if c != key])


LATEST_ORDER = ["fetched_at", "response_id", "pos"]


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row (batch has one row per key)."""
    keys = batch.select(key)
    return target.join(keys, key, "left_anti").unionByName(batch.select(*target.columns))


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by column name: nothing merged or removed."""
    return target.unionByName(batch.select(*target.columns))


def keep_with_parents(batch: DataFrame, checks: list[tuple[str, DataFrame, bool]], key: str = "id"):
    """Split a batch into rows whose foreign keys all name a parent and rows that do not.

    ``checks``: (fk column, parent table, NULL allowed, reason). Returns (kept, quarantined)
    where quarantined carries the ``reason`` of its first failed check.
    """
    kept = batch
    for fk, parent, allow_null, _ in checks:
        kept = fk_semi_join(kept, parent, fk, allow_null=allow_null)
    rejected = batch.join(kept.select(key), key, "left_anti")
    reason = F.lit(None).cast("string")
    for fk, parent, allow_null, why in reversed(checks):
        alias = f"__p_{fk}"
        parent_keys = parent.select(F.col("id").alias(alias)).distinct()
        rejected = rejected.join(parent_keys, rejected[fk] == parent_keys[alias], "left")
        bad = F.col(alias).isNull() & (F.lit(not allow_null) | F.col(fk).isNotNull())
        reason = F.when(bad, F.lit(why)).otherwise(reason)
    cols = batch.columns
    rejected = rejected.select(*cols, reason.alias("reason"))
    return kept, rejected


def value_changes(before: DataFrame, batch: DataFrame, table_name: str) -> DataFrame:
    """What an upsert of ``batch`` changes: a row per changed value, and one per added id.

    Only the batch is compared, as all other rows stay. Numbers and texts have columns of their own.
    """
    stored = before.select(F.col("id"), F.struct("*").alias("old"))
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    changes = []
    for field in batch.select(*before.columns).schema.fields:
        old, new = F.col(f"old.{field.name}"), F.col(field.name)
        if isinstance(field.dataType, NumericType):
            values = [text, text, old.cast("double"), new.cast("double")]
        else:
            values = [old.cast("string"), new.cast("string"), number, number]
        differs = F.col("old").isNull() if field.name == "id" else F.col("old").isNotNull() & ~old.eqNullSafe(new)
        names = ["old_text", "new_text", "old_number", "new_number"]
        changes.append(F.when(differs, F.struct(F.lit(field.name).alias("column_name"), *(v.alias(n) for v, n in zip(values, names)))))
    listed = F.inline(F.filter(F.array(*changes), lambda change: change.isNotNull()))
    return batch.join(stored, "id", "left").select(F.lit(table_name).alias("table_name"), "id", listed)
