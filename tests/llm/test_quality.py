import random
import re

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import quality_classifier, quality_rules


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark, odd_documents, no_documents):
    rnd = random.Random(6)
    texts = ["".join(rnd.choices(["a", "b", "#", " ", "\n", "\t", "É|", " c "], k=rnd.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts, 100)], "doc_id long, text string, lang string")
    docs = docs.unionByName(odd_documents.select("doc_id", "text", "lang"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality_rules.judge(docs).collect()
    assert {r["id"]: tuple(r[n] for n in names) for r in rows} == {r[0]: slow_counts(r[1]) for r in docs.collect()}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge(no_documents).count() == 0


def test_distance_of_histograms(spark):
    rows = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([0.0, 0.0], [0.5, 0.5])], "p array<double>, q array<double>")
    got = [r[0] for r in rows.select(quality_rules.jensen_shannon(F.col("p"), F.col("q"))).collect()]
    assert np.allclose(got, [1, 0, 0.5 ** 0.5])


def test_divergent_text_is_rejected_and_ordinary_text_kept(spark):
    rnd = random.Random(7)
    plain = ["the", "of", "and", "to", "house", "river", "walks", "in", "green", "that", "stone"]
    rows = [(i, " ".join(rnd.choices(plain, k=120)), "en") for i in range(50)]
    rows.append((99, " ".join(f"X{rnd.randrange(10**6)}" for _ in range(120)), "en"))
    kept = {r["id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept.pop(99) is False and all(kept.values())


def test_classifier_on_held_out_rows(spark, odd_documents, no_documents):
    rnd = random.Random(8)
    words = ["river", "house", "the", "of", "stone", "walking", "under"]
    good = [" ".join(rnd.choices(words, k=rnd.randrange(20, 200))) + "." for _ in range(200)]
    bad = [" ".join(w.upper() + "##" for w in rnd.choices(words, k=rnd.randrange(20, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, int(i < 200)) for i, t in enumerate(good + bad)], "doc_id long, text string, label int")
    x = quality_classifier.text_statistics(docs).join(docs.select(F.col("doc_id").alias("id"), "label"), "id")
    model = quality_classifier.fit(x.where("id % 4 <> 2"))
    tested = quality_classifier.classify(x.where("id % 4 = 2"), model).join(docs, F.col("id") == F.col("doc_id"))
    assert tested.where("predicted <> label").count() == 0
    odd = quality_classifier.classify(quality_classifier.text_statistics(odd_documents), model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_classifier.classify(quality_classifier.text_statistics(no_documents), model).count() == 0


def test_classifier_without_examples_is_undecided(spark):
    rows = quality_classifier.text_statistics(spark.createDataFrame([(1, "some text")], "doc_id long, text string"))
    for labels, want in (([], 0.5), ([(1, None)], 0.5)):
        known = rows.join(spark.createDataFrame(labels, "id long, label int"), "id")
        assert quality_classifier.classify(rows, quality_classifier.fit(known)).first()["score"] == want
    only_one = rows.withColumn("label", F.lit(1))
    assert quality_classifier.classify(rows, quality_classifier.fit(only_one)).first()["score"] > 0.5


def test_moments_match_numpy(spark):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(300, 4)), rng.integers(0, 2, 300)
    rows = spark.createDataFrame([(r.tolist(), int(k)) for r, k in zip(x, y)], "x array<double>, label int")
    model = quality_classifier.fit(rows, shrinkage=0, ridge=0)
    for k in (0, 1):
        part = x[y == k]
        covariance = np.linalg.inv(model.whitenings[k].T @ model.whitenings[k])
        assert np.allclose(model.means[k], part.mean(0)) and np.allclose(covariance, np.cov(part.T, bias=True))
