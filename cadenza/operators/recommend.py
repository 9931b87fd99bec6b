"""Track recommendation for many playlists at once.

Items are tracks with audio features and no missing value. Seeds come from playlist
titles by exact name match. Two recommenders are offered: the names of the k nearest
items of each seed by Euclidean distance, and the names of the k items most
cosine-similar to the mean vector of a playlist's matched items. Both search exactly
(see ``neighbours``) and can run on raw, min-max scaled or z-scored features.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.functions.casts import to_double
from cadenza.operators import features as feat
from cadenza.operators.clean import drop_columns
from cadenza.operators.joins import features_with_tracks
from cadenza.operators.neighbours import knn
from cadenza.operators.ranking import row_number_within
from cadenza.schemas import COS15, KNN16


def track_feature_table(features: DataFrame, tracks: DataFrame) -> DataFrame:
    """id, name and the 16 features as doubles (explicit as 1/0); rows with any NULL dropped."""
    joined = drop_columns(features_with_tracks(features, tracks), ["artist_id", "album_id", "disc_number", "external_urls", "duration_ms_y"])
    out = joined.select("id", "name", *[to_double(F.col(c)).alias(c) for c in KNN16])
    complete = F.col("id").isNotNull()
    for c in ["name", *KNN16]:
        complete = complete & F.col(c).isNotNull()
    return out.filter(complete)


def playlist_coverage(playlists: DataFrame, tracks: DataFrame, items: DataFrame) -> DataFrame:
    """Per playlist: its distinct titles, and how many name a stored track or an item of the recommenders.

    Names are reduced to distinct ones before the join, so a title that thousands of tracks
    carry counts once.
    """
    stored = tracks.select(F.col("name").alias("title")).distinct().withColumn("stored", F.lit(1))
    usable = items.select(F.col("name").alias("title")).distinct().withColumn("usable", F.lit(1))
    titles = playlist_titles(playlists).join(stored, "title", "left").join(usable, "title", "left")
    counts = titles.groupBy("playlist_id").agg(F.count("title").alias("n_titles"), F.count("stored").alias("n_matched"),
                                               F.count("usable").alias("n_usable"))
    none = F.lit(0).cast("long")
    return playlists.select("playlist_id").distinct().join(counts, "playlist_id", "left").select(
        "playlist_id", *(F.coalesce(c, none).alias(c) for c in ("n_titles", "n_matched", "n_usable")),
        (F.col("n_matched") / F.col("n_titles")).alias("share_matched"), (F.col("n_usable") / F.col("n_titles")).alias("share_usable"))


def playlist_titles(playlists: DataFrame) -> DataFrame:
    """Distinct non-NULL (playlist_id, title) pairs."""
    return playlists.filter(F.col("title").isNotNull()).select("playlist_id", "title").distinct()


def tracks_by_title(playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every track whose name equals a playlist title exactly, once per (playlist, title, track).

    Both sides are made distinct before the join. A popular title gives far more matches than rows on
    either side, so the matches themselves are never shuffled.
    """
    named = tracks.filter(F.col("name").isNotNull()).select(F.col("name").alias("title"), F.col("id").alias("track_id")).distinct()
    return playlist_titles(playlists).join(named, "title").select("playlist_id", "title", "track_id")


def seed_track_match(playlists: DataFrame, items: DataFrame) -> DataFrame:
    """Per (playlist, title): the item with that exact name and the smallest id.

    Items are reduced to one row per name before the join, so a title shared by many
    tracks costs one row, not one per track.
    """
    first_per_name = items.groupBy(F.col("name").alias("title")).agg(F.min("id").alias("track_id"))
    return playlist_titles(playlists).join(first_per_name, "title").select("playlist_id", "title", "track_id")


def scaled_items(items: DataFrame, dims: list[str], scale: str | None) -> DataFrame:
    """Items with ``dims`` rescaled over all items: None (raw), 'minmax' or 'zscore' (0 for constant columns).

    The result is checkpointed to shared storage: the searches read it several times, and
    cutting the plan here keeps the statistics subqueries out of every later join.
    """
    from cadenza.session import shared_dir

    shared_dir(items.sparkSession)
    if scale is None:
        return items.checkpoint(eager=True)
    if scale == "minmax":
        exprs = feat.minmax_columns(items, dims)
    elif scale == "zscore":
        exprs = feat.zscore_columns(items, dims, constant_value=0.0)
    else:
        raise ValueError(f"unknown scale {scale!r}")
    return items.select("id", "name", *[exprs[c].alias(c) for c in dims]).checkpoint(eager=True)


def knn_neighbors(playlists: DataFrame, items: DataFrame, k: int = 5, dims: list[str] = KNN16,
                  scale: str | None = None) -> DataFrame:
    """The k nearest items of every seed track (itself included), per (playlist, title)."""
    items = scaled_items(items, dims, scale)
    seeds = seed_track_match(playlists, items)
    distinct_seeds = seeds.select("track_id").distinct()
    queries = items.join(distinct_seeds, items["id"] == distinct_seeds["track_id"], "left_semi").select(
        F.col("id").alias("qid"), *dims)
    found = knn(items.select("id", *dims), queries, dims, k)
    return seeds.join(found, seeds["track_id"] == found["qid"]).select(
        "playlist_id", "title", "rank", "neighbor_id", "distance")


def recommend_knn(playlists: DataFrame, items: DataFrame, k: int = 5, exclude_seeds: bool = True,
                  scale: str | None = None, dims: list[str] = KNN16) -> DataFrame:
    """Distinct neighbour names per playlist; with ``exclude_seeds`` names equal to a title are removed."""
    neigh = knn_neighbors(playlists, items, k, dims, scale)
    names = items.select(F.col("id").alias("neighbor_id"), "name")
    out = neigh.join(names, "neighbor_id").select("playlist_id", "name").distinct()
    if exclude_seeds:
        titles = playlist_titles(playlists).select("playlist_id", F.col("title").alias("name"))
        out = out.join(titles, ["playlist_id", "name"], "left_anti")
    return out


def playlist_centroid(playlists: DataFrame, items: DataFrame, dims: list[str] = COS15) -> DataFrame:
    """Element-wise mean vector of all items matching a playlist's titles (each item once).

    Items are pre-aggregated per name (count and per-dimension sums), so a popular title
    adds one row to a playlist regardless of how many tracks carry it.
    """
    per_name = items.groupBy(F.col("name").alias("title")).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(c) for c in dims])
    joined = playlist_titles(playlists).join(per_name, "title")
    sums = joined.groupBy("playlist_id").agg(F.sum("__n").alias("n_items"), *[F.sum(c).alias(c) for c in dims])
    return sums.select("playlist_id", "n_items",
                       F.array(*[F.col(c) / F.col("n_items") for c in dims]).alias("centroid"))


def cosine_scores(playlists: DataFrame, items: DataFrame, k: int = 5, dims: list[str] = COS15,
                  scale: str | None = None) -> DataFrame:
    """Per playlist, the k items most cosine-similar to its centroid (ties by smaller id), with scores.

    The top k by cosine similarity are the k nearest unit vectors, so the search is the
    exact nearest-neighbour search on normalised vectors; scores are then recomputed from
    the original vectors. Items with a zero vector score 0 and are merged in separately.
    """
    items = scaled_items(items, dims, scale)
    cents = playlist_centroid(playlists, items, dims)
    cvec = [F.col("centroid").getItem(i) for i in range(len(dims))]
    cnorm = F.sqrt(sum((c * c for c in cvec), F.lit(0.0)))
    inorm = F.sqrt(sum((F.col(c) * F.col(c) for c in dims), F.lit(0.0)))
    unit_items = items.filter(inorm > 0).select("id", *[(F.col(c) / inorm).alias(c) for c in dims])
    queries = cents.filter(cnorm > 0).select(F.col("playlist_id").alias("qid"),
                                             *[(v / cnorm).alias(c) for v, c in zip(cvec, dims)])
    found = knn(unit_items, queries, dims, k)
    # Exact scores of the candidates from the un-normalised vectors.
    cand = found.select(F.col("qid").alias("playlist_id"), F.col("neighbor_id").alias("track_id"))
    # Zero-vector items score 0; only the k smallest of their ids can matter (a bounded set,
    # read as a scalar subquery). A zero centroid scores 0 against every item, so there the
    # k smallest ids overall are the candidates.
    zero_ids = (items.filter(inorm == 0).select("id").orderBy("id").limit(k)
                .agg(F.collect_list("id")).scalar())
    first_ids = items.select("id").orderBy("id").limit(k).agg(F.collect_list("id")).scalar()
    extra = cents.select("playlist_id", F.explode(F.when(cnorm == 0, first_ids).otherwise(zero_ids)).alias("track_id"))
    all_cand = cand.unionByName(extra).distinct()
    ivec = items.select(F.col("id").alias("track_id"), "name", *dims)
    scored = all_cand.join(ivec, "track_id").join(cents, "playlist_id")
    dot = sum((F.col(c) * v for c, v in zip(dims, cvec)), F.lit(0.0))
    score = F.coalesce(F.try_divide(dot, inorm * cnorm), F.lit(0.0))
    w = Window.partitionBy("playlist_id").orderBy(F.desc("score"), "track_id")
    ranked = scored.select("playlist_id", "track_id", "name", score.alias("score")).withColumn(
        "rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("playlist_id", "rank", "track_id", "name", "score")


def recommend_cosine(playlists: DataFrame, items: DataFrame, k: int = 5, dims: list[str] = COS15,
                     scale: str | None = None) -> DataFrame:
    """Distinct names among each playlist's k best cosine matches (seeds allowed)."""
    return cosine_scores(playlists, items, k, dims, scale).select("playlist_id", "name").distinct()


def catalogue_neighbours(items: DataFrame, k: int = 5, dims: list[str] = KNN16, scale: str | None = "minmax",
                         error: float = 0.0) -> DataFrame:
    """For every item, its k nearest other items (itself excluded, identical vectors kept)."""
    items = scaled_items(items, dims, scale)
    queries = items.select(F.col("id").alias("qid"), *dims, F.col("id").alias("self_id"))
    found = knn(items.select("id", *dims), queries, dims, k, exclude_self=True, error=error)
    return found.select(F.col("qid").alias("track_id"), "rank", "neighbor_id", "distance")


QUERY_BLOCK = 4096  # playlists that are ranked in one pass over the items
ITEM_BLOCK = 1024


def withheld_title_ranks(playlists: DataFrame, items: DataFrame, dims: list[str] = COS15) -> DataFrame:
    """Withhold the last usable title of each playlist and rank it in the whole catalogue by the others.

    A title is usable if an item carries it. All items are scored by cosine similarity with the mean
    z-scored vector of the items that the other titles name. Returns per playlist with two usable
    titles or more: ``title``, its best ``score``, ``rank`` (1 plus the number of items that score
    more than 1e-9 higher) and ``n_items``. Playlists are sent to the tasks in blocks of bounded
    size, and each task returns one count per playlist.
    """
    spark = items.sparkSession
    items = scaled_items(items, dims, "zscore")
    total = items.count()
    names = items.select(F.col("name").alias("title")).distinct()
    usable = playlists.join(names, "title").groupBy("playlist_id", "title").agg(F.max("position").alias("position"))
    last = usable.groupBy("playlist_id").agg(F.max_by("title", "position").alias("withheld"), F.count("*").alias("n")).filter("n > 1")
    others = usable.join(last, "playlist_id").filter("title <> withheld")
    vector = F.array(*[F.col(c) for c in dims])
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    unit = lambda v: F.transform(v, lambda x: F.coalesce(F.try_divide(x, length(v)), F.lit(0.0)))
    wanted = last.join(playlist_centroid(others, items, dims), "playlist_id").select(
        "playlist_id", F.col("withheld").alias("title"), unit(F.col("centroid")).alias("centre"))
    units = items.select("name", unit(vector).alias("unit"))
    dot = F.aggregate(F.zip_with("centre", "unit", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    # A popular title has many items for many playlists. A maximum alone is kept up to date as they are
    # joined; with the centre beside it, all these pairs would be sorted first.
    best = wanted.join(units.withColumnRenamed("name", "title"), "title").groupBy("playlist_id").agg(F.max(dot).alias("score"))
    scored = wanted.join(best, "playlist_id")
    scored = row_number_within(scored.withColumn("all", F.lit(0)), ["all"], ["playlist_id"]).checkpoint(eager=True)

    def higher(block: int) -> DataFrame:
        part = scored.filter(F.floor((F.col("rn") - 1) / QUERY_BLOCK) == block).select("playlist_id", "score", "centre").toPandas()
        shared = spark.sparkContext.broadcast((part.playlist_id.to_numpy(), part.score.to_numpy(), np.array(part.centre.to_list()).reshape(len(part), len(dims)).T))

        def count(batches):
            ids, scores, centres = shared.value
            above = np.zeros(len(ids), int)
            for rows in batches:
                for start in range(0, len(rows), ITEM_BLOCK):
                    x = np.array(rows.unit.iloc[start:start + ITEM_BLOCK].to_list())
                    above += (x @ centres > scores + 1e-9).sum(axis=0)
            yield pd.DataFrame({"playlist_id": ids, "above": above})

        return units.select("unit").mapInPandas(count, "playlist_id long, above long")

    blocks = -(-scored.count() // QUERY_BLOCK) or 1
    above = reduce(DataFrame.union, map(higher, range(blocks))).groupBy("playlist_id").agg(F.sum("above").alias("above"))
    return scored.join(above, "playlist_id").select("playlist_id", "title", "score", (F.col("above") + 1).alias("rank"),
                                                    F.lit(total).cast("long").alias("n_items"))
