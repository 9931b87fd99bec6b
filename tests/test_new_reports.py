"""Change log, missing lookups, withheld songs and the feature table from CSV files."""

import numpy as np

from cadenza.operators.recommend import scaled_items
from cadenza.plans import ingest, recommendations
from cadenza.schemas import CATALOG_ORDER, COS15
from cadenza.sources.tables import read_table


def test_missing_lookups_cover_every_gap_once(spark, sf001):
    albums, tracks, features = ({r[0] for r in read_table(spark, sf001, t).select("id").collect()} for t in ("albums", "tracks", "audio_features"))
    wanted = {r[0] for r in read_table(spark, sf001, "tracks").select("album_id").collect()} - {None}
    want = {"albums": (20, wanted - albums), "tracks": (50, features - tracks), "audio_features": (100, tracks - features)}
    rows = sorted(ingest.plan_missing_lookups(spark, sf001).collect(), key=lambda r: (r.endpoint, r.batch_no))
    for endpoint, (size, ids) in want.items():
        batches = [r for r in rows if r.endpoint == endpoint]
        assert [i for r in batches for i in r.ids.split(",")] == sorted(ids)
        assert [r.batch_no for r in batches] == list(range(len(batches))) and all(r.n == size for r in batches[:-1])


def test_withheld_songs_match_brute_force(spark, sf001):
    items = scaled_items(recommendations.track_feature_table(spark, sf001), COS15, "zscore").toPandas()
    x = items[COS15].to_numpy(float)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    raw = items[COS15].to_numpy(float)
    want = {}
    for playlist, rows in read_table(spark, sf001, "playlists").toPandas().groupby("playlist_id"):
        usable = rows[rows.title.isin(set(items.name))].sort_values("position")
        if usable.title.nunique() > 1:
            title = usable.title.iloc[-1]
            centre = raw[items.name.isin(set(usable.title) - {title})].mean(axis=0)
            scores = x @ centre / np.linalg.norm(centre)
            score = scores[items.name == title].max()
            want[playlist] = (title, score, 1 + (scores > score + 1e-9).sum(), len(items))
    got = {r.playlist_id: (r.title, r.score, r["rank"], r.n_items) for r in recommendations.evaluate_recommendations(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 and got[k][2:] == want[k][2:]
