"""Misspelt titles, double recordings, next pages and predicted popularity."""

import json
import random
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import titles
from cadenza.operators.ingest import next_pages
from cadenza.operators.popularity import predict_popularity
from cadenza.operators.recommend import tracks_by_title
from cadenza.plans import recommendations
from cadenza.sources.tables import read_table


def plain(text):
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text or "").lower()).split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(title, names):
    if not plain(title):
        return None, None
    near = [(edits(plain(title), plain(n)), n != title, n) for n in names if abs(len(plain(title)) - len(plain(n))) <= 2]
    distance, _, name = min(near, default=(9, 0, None))
    return (name, distance) if distance <= 2 else (None, None)


def test_titles_match_brute_force(spark):
    rnd = random.Random(8)
    word = lambda n: "".join(rnd.choices("abé ", k=n))
    names = [word(rnd.randrange(0, 9)) for _ in range(150)] + [None, " ", "Ab", "AB", "ab", "éa", "x" * 40]
    typed = [word(rnd.randrange(0, 10)) for _ in range(150)] + [None, "\t", "AB", "aB", "éa", "x" * 38, "x" * 37, "漢"]
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(typed)], "playlist_id long, position int, title string")
    got = {r["position"]: (r["title"], r["name"], r["distance"]) for r in titles.closest_titles(rows, spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    stored = [n for n in names if plain(n)]
    assert got == {i: (t, *closest(t, stored)) for i, t in enumerate(typed)}


def test_stored_titles_get_their_names(spark, sf0001):
    names = {r[0] for r in read_table(spark, sf0001, "tracks").select("name").collect() if plain(r[0])}
    rows = recommendations.correct_playlist_titles(spark, sf0001).collect()
    assert len(rows) == read_table(spark, sf0001, "typed_playlists").count()
    assert all((r["name"], r["distance"]) == closest(r["title"], names) for r in rows)


def test_recordings_are_chains_of_close_lengths(spark, sf001):
    made = spark.createDataFrame([("a", "x", "Song ", 1000, 5), ("b", "x", "song", 2900, None), ("c", "x", "SONG", 4800, 9), ("d", "x", "song", 6900, 1),
                                  ("e", "y", "song", 1000, 1), ("f", "x", None, 1000, 1), ("g", "x", "song", None, 1), ("h", "z", "q", 5, None), ("i", "z", "q", 5, None)],
                                 "id string, artist_id string, name string, duration_ms int, popularity int")
    assert {tuple(r) for r in titles.duplicate_recordings(made).collect()} == {("a", "c", 3), ("b", "c", 3), ("c", "c", 3), ("h", "h", 2), ("i", "h", 2)}
    songs = defaultdict(list)
    for r in read_table(spark, sf001, "tracks").collect():
        if r["name"] is not None and r["duration_ms"] is not None:
            songs[r["artist_id"], unicodedata.normalize("NFC", r["name"].strip().lower())].append(r)
    want = set()
    for rows in songs.values():
        rows.sort(key=lambda r: r["duration_ms"])
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i]["duration_ms"] - rows[i - 1]["duration_ms"] > 2000), len(rows)]
        for part in (rows[a:b] for a, b in zip(cuts, cuts[1:]) if b - a > 1):
            best = min(part, key=lambda r: (r["popularity"] is None, -(r["popularity"] or 0), r["id"]))["id"]
            want |= {(r["id"], best, len(part)) for r in part}
    assert {tuple(r) for r in recommendations.duplicate_recordings(spark, sf001).collect()} == want


def test_pages_cover_the_rest_of_each_list(spark):
    rows = [("artist_albums", "a", 55), ("artist_albums", "b", 20), ("album_tracks", "c", 31), ("album_tracks", "d", None), ("search", "e", 99), ("album_tracks", "f", 90)]
    latest = spark.createDataFrame([(e, k, json.dumps({"items": [], "total": n})) for e, k, n in rows], "endpoint string, request_key string, body string")
    assert sorted(tuple(r)[1:] for r in next_pages(latest).collect()) == [("a", 20, 20), ("a", 40, 15), ("c", 30, 1), ("f", 30, 30), ("f", 60, 30)]


def test_predictions_beat_the_albums_line_and_never_see_their_fold(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = recommendations.predict_track_popularity(spark, folder).toPandas()
    tracks = read_table(spark, folder, "tracks")
    assert len(rows) == tracks.filter("popularity is not null").count() and rows.notna().all().all() and set(rows.fold) == set(range(5))
    album = read_table(spark, folder, "albums").select(F.col("id").alias("album_id"), F.col("popularity").alias("album")).dropna()
    known = rows.merge(tracks.select("id", "album_id").join(album, "album_id").toPandas(), on="id")
    line = np.polyval(np.polyfit(known.album, known.popularity, 1), known.album)
    assert np.sqrt((known.surplus ** 2).mean()) <= 1.1 * np.sqrt(((known.popularity - line) ** 2).mean())
    assert known.groupby("album_id").fold.nunique().max() == 1
    changed = tracks.join(spark.createDataFrame(rows.loc[rows.fold == 2, ["id"]]).withColumn("hit", F.lit(True)), "id", "left").withColumn(
        "popularity", F.when(F.col("hit"), 100 - F.col("popularity")).otherwise(F.col("popularity"))).drop("hit")
    others = [read_table(spark, folder, t) for t in ("albums", "artists", "audio_features")]
    again = predict_popularity(changed, *others).filter("fold = 2").toPandas().set_index("id").predicted
    assert again.to_numpy() == pytest.approx(rows.set_index("id").predicted[again.index].to_numpy(), abs=1e-6)


def test_matches_of_popular_titles_are_not_shuffled(spark):
    playlists = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None)], "playlist_id long, title string")
    tracks = spark.createDataFrame([("x", "a"), ("x", "a"), ("y", "a"), ("z", "A"), ("n", None)], "id string, name string")
    found = tracks_by_title(playlists, tracks)
    assert sorted(map(tuple, found.collect())) == [(1, "a", "x"), (1, "a", "y"), (2, "a", "x"), (2, "a", "y")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_pieces_of_typed_titles_are_not_broadcast(spark):
    made = spark.createDataFrame([(1, i, f"sohg {i}") for i in range(50)], "playlist_id long, position int, title string")
    found = titles.closest_titles(made, spark.createDataFrame([(f"song {i}",) for i in range(50)], "name string"))
    assert {(r["name"], r["distance"]) for r in found.collect()} == {(f"song {i}", 1) for i in range(50)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) .*\bat\b.*", plan)
    assert joins and set(joins) == {"SortMergeJoin"}, plan
