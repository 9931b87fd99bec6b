"""Edge cases of the operators on small inputs built here (all rows are made up for the tests)."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.functions.dates import parse_partial_date, parse_strict_date
from cadenza.functions.text import strip_whitespace
from cadenza.functions.vectors import cosine_similarity
from cadenza.operators import features as feat
from cadenza.operators import clean, ingest, joins, profile, upsert
from cadenza.operators.ranking import row_number_within
from cadenza.sources.responses import decode_responses, response_rejects


def test_release_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["1999-07-04", "1999-7-4", "1999-07", "1999", "0000", "2023-02-30",
                                               " 1999", None, "1500-01-01"]], "d string")
    rows = df.select(parse_strict_date("d").alias("s"), parse_partial_date("d").alias("p")).collect()
    d = dt.date
    assert [r.s for r in rows] == [d(1999, 7, 4), d(1999, 7, 4), None, None, None, None, None, None, None]
    assert [r.p for r in rows] == [d(1999, 7, 4), d(1999, 7, 4), d(1999, 7, 1), d(1999, 1, 1), None, None, None,
                                   None, d(1500, 1, 1)]


def test_strip_whitespace(spark):
    # Made-up seed lines with tabs, carriage returns and no-break spaces.
    df = spark.createDataFrame([(" a b\t",), (" Zoë\r",), ("",), ("  ",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["a b", "Zoë", "", ""]


def test_decode_and_rejects(spark):
    rows = [(1, 10, "search", "a", 1, 429, "{}"), (2, 10, "search", "a", 2, 200, '{"ok":1}'),
            (2, 10, "search", "a", 2, 200, '{"ok":1}'),
            (3, 11, "search", "b", 1, 429, "{}"), (4, 11, "search", "b", 2, 429, "{}"), (5, 11, "search", "b", 3, 429, "{}"),
            (6, 12, "albums", "c", 1, 404, "{}")]
    df = spark.createDataFrame(rows, "response_id long, request_id long, endpoint string, request_key string, "
                                     "attempt int, status int, body string").withColumn(
        "fetched_at", F.current_timestamp())
    dec = decode_responses(df).collect()
    assert [(r.request_id, r.response_id) for r in dec] == [(10, 2)]
    rej = sorted((r.request_id, r.attempts, r.last_status) for r in response_rejects(df).collect())
    assert rej == [(11, 3, 429), (12, 1, 404)]


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([("a", 5, 1), ("a", None, 2), ("c", 3, 3)], "id string, v int, seq int")
    latest = upsert.latest_per_key(batch, ["id", "v"], ["seq"])
    out = sorted(tuple(r) for r in upsert.upsert_by_key(target, latest).collect())
    assert out == [("a", None), ("b", 2), ("c", 3)]
    again = sorted(tuple(r) for r in upsert.upsert_by_key(upsert.upsert_by_key(target, latest), latest).collect())
    assert again == out


def test_fk_filter_and_violations(spark):
    parent = spark.createDataFrame([("a",)], "id string")
    child = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "z"), ("4", None)], "id string, artist_id string")
    kept = sorted(r.id for r in joins.fk_semi_join(child, parent, "artist_id").collect())
    assert kept == ["1", "2"]
    v = joins.key_violations({"artists": parent, "albums": child}).collect()
    assert [(r.table_name, r.id, r.violation, r.fk_value) for r in v] == [("albums", "3", "missing_artist", "z")]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = profile.describe_numeric({"t": df}).collect()[0]
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)


def test_quartiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 997).tolist()
    df = spark.createDataFrame([(int(v),) for v in vals], "x int")
    r = profile.describe_numeric({"t": df}).collect()[0]
    assert r.q25 == pytest.approx(np.quantile(vals, 0.25))
    assert r.q50 == pytest.approx(np.quantile(vals, 0.5))
    assert r.q75 == pytest.approx(np.quantile(vals, 0.75))


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (None, None)], "a double, c double")
    rows = {(r.column_name, r.bin): r.n for r in profile.feature_histograms(df, ["a", "c"]).collect()}
    assert rows[("a", 1)] == 1 and rows[("a", 20)] == 1 and sum(v for (c, _), v in rows.items() if c == "a") == 2
    assert rows[("c", 11)] == 2 and len([k for k in rows if k[0] == "c"]) == 20


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (4.0, 2.0, 2.0), (None, 9.0, 2.0), (7.0, None, 2.0)],
                               "a double, b double, k double")
    r = {(x.col_a, x.col_b): x.r for x in profile.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.327327, abs=1e-6) and r[("b", "a")] == r[("a", "b")]
    assert r[("a", "k")] is None and r[("k", "k")] is None and r[("a", "a")] == 1.0


def test_impute_scale_zscore(spark):
    df = spark.createDataFrame([("x", 1, 7), ("y", None, 7), ("z", 3, 7)], "id string, a int, c int")
    out = {r.id: r for r in feat.prepare_features(df, ["a", "c"]).collect()}
    assert out["y"].imputed_a == 2.0
    assert [out[i].scaled_features[0] for i in "xyz"] == [0.0, 0.5, 1.0]
    assert [out[i].scaled_features[1] for i in "xyz"] == [0.5, 0.5, 0.5]
    assert [out[i].zscore_a for i in "xyz"] == pytest.approx([-1.0, 0.0, 1.0])
    assert out["x"].zscore_c is None
    m = feat.impute_mean(spark.createDataFrame([("p", 1), ("q", 2), ("r", None)], "id string, v int"), ["v"])
    assert sorted(r.imputed_v for r in m.collect()) == [1.0, 1.5, 2.0]


def test_cosine_zero_vector(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 2.0)], "a double, b double, c double, d double")
    assert df.select(cosine_similarity([F.col("a"), F.col("b")], [F.col("c"), F.col("d")])).first()[0] == 0.0


def test_distributed_row_numbers(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("v"))
    got = row_number_within(df, ["g"], ["v"]).toPandas()
    want = got.sort_values(["g", "v"]).groupby("g").cumcount() + 1
    assert (got.sort_values(["g", "v"])["rn"].to_numpy() == want.to_numpy()).all()


def _brute(items: pd.DataFrame, queries: pd.DataFrame, dims, k, exclude_self):
    xv = items[dims].to_numpy(float)
    ids = items["id"].to_numpy(str)
    out = {}
    for _, q in queries.iterrows():
        d = np.sqrt(((xv - q[dims].to_numpy(float)) ** 2).sum(axis=1))
        order = sorted(range(len(ids)), key=lambda i: (d[i], ids[i]))
        if exclude_self:
            order = [i for i in order if ids[i] != q["qid"]]
        out[q["qid"]] = [(ids[i], d[i]) for i in order[:k]]
    return out


def test_slice_range_checks_bounds(spark):
    df = spark.range(5).select(F.col("id").alias("pos"))
    assert [r.pos for r in ingest.slice_range(df, "pos", 1, 3).collect()] == [1, 2]
    assert ingest.slice_range(df, "pos", 2, 2).collect() == []
    for start, end in [(5, 5), (0, 6)]:
        with pytest.raises(Exception):
            ingest.slice_range(df, "pos", start, end).collect()


def test_normalize_audio_features_positions(spark):
    rec = {"id": "t1", "danceability": 0.5, "energy": 0.1, "key": 1, "loudness": -3.0, "mode": 1,
           "speechiness": 0.1, "acousticness": 0.2, "instrumentalness": 0.0, "liveness": 0.3, "valence": 0.4,
           "tempo": 100.0, "duration_ms": 1000, "time_signature": 4}
    body = json.dumps({"audio_features": [rec, None, dict(rec, id="t2")]})
    dec = spark.createDataFrame([(1, 1, "audio_features", "t1,x,t2", 1, body)],
                                "request_id long, response_id long, endpoint string, request_key string, "
                                "attempt int, body string").withColumn("fetched_at", F.current_timestamp())
    rows = ingest.normalize_audio_features(dec).collect()
    assert [(r.pos, r.id) for r in rows] == [(0, "t1"), (2, "t2")]
    assert not math.isnan(rows[0].tempo)


def test_projections_refuse_unknown_columns(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert clean.project_columns(rows, ["c", "a"]).columns == ["c", "a"] and clean.drop_columns(rows, ["b"]).columns == ["a", "c"]
    for operator in (clean.project_columns, clean.drop_columns):
        with pytest.raises(ValueError, match="unknown"):
            operator(rows, ["a", "x"])


def test_dates_refuse_a_line_break(spark):
    rows = spark.createDataFrame([("2001-02-03\n",), ("2001\n",), ("2001-02-03",)], "d string")
    got = rows.select(parse_strict_date("d"), parse_partial_date("d")).collect()
    assert [tuple(x is None for x in r) for r in got] == [(True, True), (True, True), (False, False)]
