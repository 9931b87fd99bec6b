"""Predicts how popular a track is from its sound, album and artist."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import PREP10

FOLDS = 5


def predict_popularity(tracks: DataFrame, albums: DataFrame, artists: DataFrame, features: DataFrame) -> DataFrame:
    """``id``, ``popularity``, ``predicted``, ``surplus`` and ``fold`` of every track with a popularity.

    A straight-line fit per fold, from the tracks of the other folds only. The tracks of an album share a
    fold, so what is predicted never saw its own album's tracks. Missing values count as 0, with a term of their own
    that says so. One pass sums the products of all terms by fold; only these sums reach the driver.
    """
    one = lambda table, key, *columns: table.select(F.col("id").alias(key), *columns).dropDuplicates([key])
    rows = (tracks.filter("popularity is not null")
            .join(one(albums, "album_id", F.col("popularity").alias("album_popularity"), F.col("total_tracks").alias("album_tracks")), "album_id", "left")
            .join(one(artists, "artist_id", F.col("popularity").alias("artist_popularity"), F.log1p(F.greatest("followers", F.lit(0))).alias("followers")), "artist_id", "left")
            .join(one(features, "feature_id", *(F.col(c).alias(f"sound_{c}") for c in PREP10)), F.col("id") == F.col("feature_id"), "left"))
    given = ["album_popularity", "album_tracks", "artist_popularity", "followers", *(f"sound_{c}" for c in PREP10), "track_number", "explicit"]
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0))
    missing = lambda c: F.col(c).isNull().cast("double")
    terms = [F.lit(1.0), *map(number, given), *map(missing, ("album_popularity", "artist_popularity", "followers", "sound_energy"))]
    fold = F.pmod(F.xxhash64("album_id"), F.lit(FOLDS)).cast("int")
    rows = rows.select("id", "popularity", fold.alias("fold"), F.array(*terms).alias("terms"))
    size = len(terms) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, size, size))
        for part in batches:
            for number, own in part.groupby("fold"):
                x = np.column_stack([np.array(own["terms"].to_list()), own["popularity"]])
                total[number] += x.T @ x
        yield pd.DataFrame({"slot": np.arange(total.size), "total": total.ravel()})

    sums = np.zeros(FOLDS * size * size)
    for slot, total in rows.mapInPandas(products, "slot long, total double").groupBy("slot").sum("total").collect():
        sums[slot] = total
    sums = sums.reshape(FOLDS, size, size)
    lines = []
    for own in sums:
        others = sums.sum(0) - own
        scale = np.sqrt(np.maximum(np.diag(others)[:-1], 1e-12))
        fit = np.linalg.lstsq(others[:-1, :-1] / np.outer(scale, scale), others[:-1, -1] / scale, rcond=1e-10)[0]
        lines.append(F.array(*map(F.lit, (fit / scale).tolist())))
    products_of = F.zip_with("terms", F.get(F.array(*lines), F.col("fold")), lambda x, w: x * w)
    predicted = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.aggregate(products_of, F.lit(0.0), lambda s, x: s + x)))
    return rows.select("id", "popularity", predicted.alias("predicted"), (F.col("popularity") - predicted).alias("surplus"), "fold")
