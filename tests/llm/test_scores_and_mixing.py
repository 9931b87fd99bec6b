import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import mixing
from cadenza.llm.backoff_scores import backoff_scores


def slow_scores(texts, backoff=0.4):
    split = {k: (t or "").lower().split() for k, t in texts.items()}
    counts = Counter(w for words in split.values() for w in words)
    total = sum(counts.values())
    pairs, documents = Counter(), defaultdict(set)
    for k, words in split.items():
        for pair in zip(["<", *words], words):
            pairs[pair] += 1
            documents[pair].add(k)
    counts["<"] = len(texts)
    out = {}
    for k, words in split.items():
        logs = [math.log(pairs[a, b] / counts[a] if len(documents[a, b]) > 1 else backoff * counts[b] / total)
                for a, b in zip(["<", *words], words)]
        out[k] = (len(words), sum(logs) / len(logs) if logs else None)
    return out


def test_scores_match_brute_force(spark, odd_documents, no_documents):
    rnd = random.Random(11)
    texts = {i: " ".join(rnd.choices(["a", "b", "C", "d", "e", f"r{i}"], k=rnd.randrange(30))) for i in range(100, 140)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    texts |= {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    want = slow_scores(texts)
    got = {r["id"]: (r["n_words"], r["score"]) for r in backoff_scores(docs).collect()}
    assert got.keys() == want.keys()
    for k, (n, score) in want.items():
        assert got[k][0] == n and (score is None) == (got[k][1] is None)
        assert score is None or math.isclose(got[k][1], score, rel_tol=1e-9)
    assert backoff_scores(no_documents).count() == 0


@pytest.mark.parametrize("most_frequent", [0, 4])
def test_rare_and_frequent_words_score_alike(spark, most_frequent):
    rnd = random.Random(12)
    texts = {i: " ".join(rnd.choices("abcdefghi", range(9, 0, -1), k=rnd.randrange(1, 12))) for i in range(30)}
    scores = backoff_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), most_frequent=most_frequent)
    # The pairs, by far the largest table, are used once: they are not joined with a table of their own counts.
    assert scores._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    want = slow_scores(texts)
    assert {r["id"]: (r["n_words"], pytest.approx(r["score"], rel=1e-9)) for r in scores.collect()} == want


def test_repeated_rows_and_null_ids_have_defined_scores(spark):
    rows = [(1, "a b a b"), (2, "a b c"), (2, "a b c"), (None, "a b"), (None, "c")]
    got = [tuple(r) for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("id").collect()]
    assert got[:2] == [(None, 0, None)] * 2 and [r[:2] for r in got[2:]] == [(1, 4), (2, 3), (2, 3)]
    assert got[3] == got[4] and got[3][2] < 0


def test_rare_words_are_told_apart(spark):
    # Made-up texts: two of words that occur once in 150,000, the others of common words.
    texts = {i: " ".join(f"{'rare' if i < 2 else 'w'}{i * 50 + j if i < 2 else j % 40}" for j in range(50 if i < 2 else 1500)) for i in range(102)}
    got = {r["id"]: r["score"] for r in backoff_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    want = slow_scores(texts)
    assert all(math.isclose(got[k], score, rel_tol=1e-9) for k, (_, score) in want.items())
    assert max(got[0], got[1]) < -10 < min(got[k] for k in range(2, 102))


def test_raking_meets_all_margins(spark):
    rng = np.random.default_rng(5)
    table = rng.random((4, 3, 2)) * 100
    targets = {"a": [0.4, 0.3, 0.2, 0.1], "b": [0.5, 0.25, 0.25], "c": [0.9, 0.1]}
    cells = spark.createDataFrame([(*map(int, i), float(n)) for i, n in np.ndenumerate(table)], "a int, b int, c int, tokens double")
    for size in (100.0, 0.3 * float(table.sum())):  # in the larger sample, some cells are drawn whole
        goals = {c: spark.createDataFrame([(i, t * size, False) for i, t in enumerate(target)], f"{c} int, goal double, all boolean")
                 for c, target in targets.items()}
        raked, rounds = mixing.rake(cells, goals, size / float(table.sum()), tolerance=1e-7)
        raked = raked.cache()
        assert raked.agg(F.max("probability")).first()[0] <= 1
        for c, target in targets.items():
            sums = raked.groupBy(c).agg(F.sum(F.col("tokens") * F.col("probability"))).orderBy(c).collect()
            assert np.allclose([r[1] / size for r in sums], target, atol=1e-6)
        plain = np.full(table.shape, size / table.sum())
        for _ in range(200):  # plain proportional fitting, each factor found by halving
            for axis, target in enumerate(targets.values()):
                others = tuple(i for i in range(3) if i != axis)
                low, high = np.zeros((2, *(len(target) if i == axis else 1 for i in range(3))))
                high += 1e3
                for _ in range(50):
                    middle = (low + high) / 2
                    over = (table * np.minimum(plain * middle, 1)).sum(others, keepdims=True) > np.reshape(target, low.shape) * size
                    low, high = np.where(over, low, middle), np.where(over, middle, high)
                plain = plain * low
        got = {(r["a"], r["b"], r["c"]): r["probability"] for r in raked.collect()}
        assert all(abs(got[i] - min(p, 1)) < 1e-4 for i, p in np.ndenumerate(plain)) and rounds < 50


def test_stated_shares(spark):
    docs = spark.range(9000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', 'c')) source", "if(id % 2 = 0, 'x', null) lang")
    properties = {"source": (F.col("source"), {"a": 3, "b": 1}), "lang": (F.col("lang"), {"x": 0.5, "": 0.5})}
    drawn = mixing.mix(docs, properties, F.lit(1), size=3000)
    counts = {r[0]: r[1] for r in drawn.groupBy("source").count().collect()}
    assert counts.keys() == {"a", "b"} and abs(counts["a"] - 2250) < 120 and abs(counts["b"] - 750) < 120
    assert abs(drawn.where("lang is null").count() - 1500) < 150


def test_null_ids_are_drawn_one_by_one(spark):
    docs = spark.range(4000).selectExpr("cast(null as long) doc_id", "id n", "if(id < 3000, 'a', 'b') source")
    assert abs(mixing.mix(docs, {"source": (F.col("source"), 0.0)}, F.lit(1)).count() - 2000) < 150


def test_a_tiny_value_does_not_thin_out_the_sample(spark):
    rows = [(i, "ab"[i % 3 == 0], "xy"[i % 5 == 0]) for i in range(20_000)]
    properties = {"source": (F.col("source"), 0.7), "lang": (F.col("lang"), 0.0)}
    sizes = []
    for extra in ([], [(-1, "a", None)]):
        docs = spark.createDataFrame(rows + extra, "doc_id long, source string, lang string")
        sizes.append(mixing.mix(docs, properties, F.lit(1)).count())
        assert abs(mixing.mix(docs, properties, F.lit(1), size=5000).count() - 5000) < 300
    assert sizes[0] > 7000 and sizes[1] > 0.9 * sizes[0]


def test_small_values_are_balanced_against_each_other(spark):
    rows = [(i, f"site{i % 300 if i % 2 else i % 300 // 10 * 10}") for i in range(60_000)]  # each site has under 2% of the tokens
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    cells = docs.groupBy("source").agg(F.count("*").alias("tokens"))
    rates = mixing.sampling_rates(cells, {"source": 0.0}, size=20_000).join(cells, "source").collect()
    assert len(rates) == cells.count() > 100
    assert all(abs(r["tokens"] * r["probability"] - 20_000 / len(rates)) < 0.01 for r in rates)
    assert mixing.mix(docs, {"source": (F.col("source"), 0.0)}, F.lit(1)).select("mixing.source").distinct().count() == len(rates)


def test_sample_has_the_target_shares(spark, odd_documents, no_documents):
    rnd = random.Random(12)
    rows = [(i, rnd.choices(["big", "mid", None], [80, 15, 5])[0], rnd.choice("xxxy"), rnd.randrange(1, 9)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, weight int")
    drawn = mixing.mix(docs, {"source": (F.col("source"), 0.5), "lang": (F.col("lang"), 0.0)}, F.col("weight")).cache()
    assert drawn.columns == [*docs.columns, "mixing"]
    total = drawn.agg(F.sum("weight")).first()[0]
    langs = {r[0]: r[1] / total for r in drawn.groupBy("lang").agg(F.sum("weight")).collect()}
    assert all(abs(v - 0.5) < 0.03 for v in langs.values())
    before = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("weight")).collect()}
    roots = {k: v ** 0.5 for k, v in before.items()}
    for source, n in drawn.groupBy("source").agg(F.sum("weight")).collect():
        assert abs(n / total - roots[source] / sum(roots.values())) < 0.03
    tokens = F.coalesce(F.length("text"), F.lit(0))
    odd = mixing.mix(odd_documents, {"source": (F.col("source"), 1.0)}, tokens)
    assert odd.count() == odd_documents.count()  # a power of 1 keeps all shares, so every document is drawn
    assert mixing.mix(no_documents, {"source": (F.col("source"), 0.5)}, tokens).count() == 0
