"""Joins of the catalogue tables and key checks.

Joins are written as plain equi-joins: the optimizer picks broadcast or sort-merge from
table statistics, adaptive execution revises the choice from runtime sizes, and its skew
handling splits the partition of the one artist credited with a large share of tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def features_with_tracks(features: DataFrame, tracks: DataFrame) -> DataFrame:
    """Audio features joined to tracks on id; ``duration_ms`` becomes ``_x`` (features) and ``_y`` (tracks)."""
    f = features.withColumnRenamed("duration_ms", "duration_ms_x")
    t = tracks.withColumnRenamed("duration_ms", "duration_ms_y")
    return f.join(t, "id", "inner")


def tracks_with_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks joined to their credited artist; shared names get ``_x`` (track) and ``_y`` (artist)."""
    shared = [c for c in tracks.columns if c in artists.columns]
    t = tracks.select(*[F.col(c).alias(f"{c}_x" if c in shared else c) for c in tracks.columns])
    a = artists.select(*[F.col(c).alias(f"{c}_y" if c in shared else c) for c in artists.columns])
    return t.join(a, t["artist_id"] == a["id_y"], "inner")


def fk_semi_join(child: DataFrame, parent: DataFrame, fk: str, parent_key: str = "id",
                 allow_null: bool = False) -> DataFrame:
    """Rows of ``child`` whose ``fk`` names a parent row; NULL keys are dropped unless ``allow_null``."""
    keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    matched = child.join(keys, child[fk] == keys["__parent_key"], "left_semi")
    if allow_null:
        matched = matched.unionByName(child.filter(F.col(fk).isNull()))
    return matched


def orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str = "id") -> DataFrame:
    """Rows of ``child`` with a non-NULL ``fk`` that names no parent row."""
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    return child.filter(F.col(fk).isNotNull()).join(keys, child[fk] == keys["__parent_key"], "left_anti")


# Foreign keys of the catalogue: (child table, column, parent table, violation name).
CATALOG_FOREIGN_KEYS = [
    ("albums", "artist_id", "artists", "missing_artist"),
    ("tracks", "artist_id", "artists", "missing_artist"),
    ("tracks", "album_id", "albums", "missing_album"),
    ("audio_features", "id", "tracks", "missing_track"),
]


def key_violations(tables: dict[str, DataFrame], foreign_keys=CATALOG_FOREIGN_KEYS,
                   key: str = "id") -> DataFrame:
    """Rows breaking a primary-key (NULL or repeated id) or foreign-key rule.

    Output: table_name, id, violation ('null_key', 'duplicate_key', 'missing_*'), fk_value.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.filter(F.col(key).isNull()).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("id"),
            F.lit("null_key").alias("violation"), F.lit(None).cast("string").alias("fk_value")))
        parts.append(df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("id"),
            F.lit("duplicate_key").alias("violation"), F.lit(None).cast("string").alias("fk_value")))
    for child, fk, parent, violation in foreign_keys:
        if child not in tables or parent not in tables:
            continue
        parts.append(orphans(tables[child], tables[parent], fk).select(
            F.lit(child).alias("table_name"), F.col(key).cast("string").alias("id"),
            F.lit(violation).alias("violation"), F.col(fk).cast("string").alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
