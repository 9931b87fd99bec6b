"""Cosine recommendations and z-scored neighbours against brute force, and the exploratory report."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators.recommend import scaled_items
from cadenza.plans import analysis, recommendations
from cadenza.schemas import COS15, KNN16
from cadenza.sources.tables import read_table


@pytest.mark.parametrize("job, scale", [(recommendations.recommend_cosine, None), (recommendations.recommend_cosine_scaled, "zscore")])
def test_names_are_those_of_the_five_most_similar_tracks(spark, sf001, job, scale):
    items = scaled_items(recommendations.track_feature_table(spark, sf001), COS15, scale).toPandas().sort_values("id")
    x = items[COS15].to_numpy(np.longdouble)
    units = x / np.sqrt((x * x).sum(axis=1))[:, None]
    got = {}
    for playlist, name in job(spark, sf001).collect():
        got.setdefault(playlist, set()).add(name)
    want = {}
    for playlist, rows in read_table(spark, sf001, "playlists").toPandas().groupby("playlist_id"):
        own = items.name.isin(set(rows.title.dropna()))
        if own.any():
            centre = x[own].mean(axis=0)
            # 1 - cosine as half a squared distance: raw vectors are so alike that the cosine itself has too few digits.
            away = ((units - centre / np.sqrt((centre * centre).sum())) ** 2).sum(axis=1)
            want[playlist] = set(items.name.to_numpy()[np.argsort(away, kind="stable")[:5]])
    assert got == want and len(want) > 5


def test_neighbours_on_z_scores(spark, sf0001):
    items = scaled_items(recommendations.track_feature_table(spark, sf0001), KNN16, "zscore").toPandas().sort_values("id").reset_index(drop=True)
    x = items[KNN16].to_numpy(float)
    distances = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    place = {key: i for i, key in enumerate(items.id)}
    rows = recommendations.catalogue_neighbours_zscore(spark, sf0001).collect()
    assert len(rows) == 5 * len(items)
    for r in rows:
        own = distances[place[r["track_id"]]]
        assert r["distance"] == pytest.approx(own[place[r["neighbor_id"]]]) == pytest.approx(np.sort(own)[r["rank"] - 1])


def test_exploratory_report_holds_the_single_reports(spark, sf0001):
    report = analysis.explore_catalog(spark, sf0001).cache()
    value = lambda name, item, measure: report.filter((F.col("report") == name) & (F.col("item") == item) & (F.col("measure") == measure)).first()["value"]
    tempo = analysis.describe_numeric(spark, sf0001).filter("column_name = 'tempo'").first()
    assert value("describe", "tempo", "q50") == pytest.approx(tempo["q50"])
    assert value("output_popularity_corr", "all", "r") == pytest.approx(analysis.output_popularity_corr(spark, sf0001).first()["r"])
    albums = {str(r["release_year"]): r["albums"] for r in analysis.albums_per_year(spark, sf0001).collect()}
    rows = report.filter("report = 'albums_per_year'").collect()
    assert {str(r["item"]): r["value"] for r in rows} == albums
