"""The catalogue built from its history, against a loop over the days; clusters, against their definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators.clusters import cluster_vectors
from cadenza.operators.features import prepare_features
from cadenza.plans import backfill, features, ingest
from cadenza.schemas import CATALOG, CATALOG_ORDER, PREP10
from cadenza.sources.tables import read_table


def load_days(decoded):
    """Tables, report and left-out rows of a plain loop over days, tables and rows."""
    rows = {name: [r.asDict() for r in make(decoded).collect()] for name, make in backfill.NORMALIZED.items()}
    tables, report, left_out = {name: {} for name in CATALOG_ORDER}, set(), set()
    for day in sorted({r["fetched_at"].date() for batch in rows.values() for r in batch}):
        for name in CATALOG_ORDER:
            latest = {}
            for r in sorted((r for r in rows[name] if r["fetched_at"].date() == day and r["id"] is not None),
                            key=lambda r: (r["fetched_at"], r["response_id"], r["pos"])):
                latest[r["id"]] = r
            counts = {"inserted": 0, "updated": 0, "quarantined": 0}
            for key, r in latest.items():
                bad = ((name in ("albums", "tracks") and r["artist_id"] not in tables["artists"] and "missing_artist")
                       or (name == "tracks" and r["album_id"] not in {None, *tables["albums"]} and "missing_album")
                       or (name == "audio_features" and key not in tables["tracks"] and "missing_track"))
                counts["quarantined" if bad else "updated" if key in tables[name] else "inserted"] += 1
                if bad:
                    left_out.add((name, day, key, bad))
                else:
                    tables[name][key] = tuple(r[c] for c in CATALOG[name].fieldNames())
            report.add((day, name, *counts.values(), len(tables[name])))
    return tables, report, left_out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_a_load_per_day(spark, data_root, tmp_path, scale):
    out = str(tmp_path / "store")
    got = [tuple(r) for r in backfill.backfill_catalog(spark, f"{data_root}/{scale}", out).collect()]
    tables, report, left_out = load_days(ingest.decode_responses(spark, f"{data_root}/{scale}"))
    assert set(got) == report and len(got) == len(report) > 4
    found = set()
    for name in CATALOG_ORDER:
        stored = spark.read.parquet(f"{out}/{name}").collect()
        assert {r["id"]: tuple(r) for r in stored} == tables[name] and len(stored) == len(tables[name])
        found |= {(name, r.crawl_date, r.id, r.reason) for r in spark.read.parquet(f"{out}/quarantine/{name}").collect()}
    assert found == left_out


def plain_k_means(x, k, seed):
    """Sum of squared distances that k-means reaches from k random rows."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(100):
        squares = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        centres = np.array([x[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_tracks_lie_in_their_nearest_cluster(spark, sf001):
    prepared = prepare_features(read_table(spark, sf001, "audio_features"), PREP10).select("id", "scaled_features")
    rows = features.cluster_tracks(spark, sf001).join(prepared, "id").collect()
    assert len(rows) == prepared.count()
    x, own = np.array([r.scaled_features for r in rows]), np.array([r.cluster for r in rows])
    assert sorted(set(own)) == list(range(8))
    centres = np.array([x[own == i].mean(axis=0) for i in range(8)])
    far = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    distance = far[np.arange(len(x)), own]
    assert np.allclose(distance, [r.distance for r in rows])
    assert (far.min(axis=1) < distance - 1e-9).mean() <= 0.01
    assert (distance ** 2).sum() <= 1.1 * min(plain_k_means(x, 8, seed) for seed in range(10))


def test_clusters_of_few_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(30)] + [(30, [None, 1.0])]
    frame = spark.createDataFrame(rows, "id int, v array<double>")
    got = {r.id: (r.cluster, r.distance) for r in cluster_vectors(frame, "v", 2).collect()}
    assert len(got) == 30 and all(d < 1e-9 for _, d in got.values())
    assert {got[i][0] for i in range(3)} == {0, 1, 2} and all(got[i] == got[i % 3] for i in got)
    assert cluster_vectors(frame.filter(F.col("id") == 30), "v", 2).count() == 0
