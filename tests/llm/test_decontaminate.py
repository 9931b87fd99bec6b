import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from cadenza.llm import decontaminate, queries
from cadenza.llm.fm_index import FMIndex


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def slow_hits(text, items, window=13):
    words, hit, found = slow_words(text), set(), set()
    for item, other in items:
        other = slow_words(other)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_counts_and_locates_all_phrases():
    rnd = np.random.default_rng(2)
    text = np.r_[rnd.integers(0, 4, 400), [0], np.tile([1, 2, 1, 2, 3], 30), [0]]
    index = FMIndex(text)
    phrases = np.array([[0, 1, 2], [1, 2, 1], [3, 3, 3], [0, 0, 3], [2, 3, 9]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = [w for w in phrase if w]
        places = [i for i in range(len(text) - len(wanted)) if list(text[i:i + len(wanted)]) == wanted]
        assert sorted(index.locate(np.arange(low, high))) == places


def test_hits_match_brute_force(spark, odd_documents, no_documents, monkeypatch):
    rnd = random.Random(4)
    words = ["The", "of", "a-b", "über", "x1", "and", "to", "in", "漢"]
    items = [(i, " ".join(rnd.choices(words, k=k))) for i, k in enumerate([0, 2, 5, 13, 14, 40, 40])] + [(7, None), (8, "one"), (8, "zwei drei")]
    texts = []
    for _ in range(40):
        parts = [" ".join(rnd.choices(words + ["zz", "yy"], k=rnd.randrange(30))) for _ in range(2)]
        texts.append(f"{parts[0]} {rnd.choice(items)[1] or ''}. {rnd.choice(items[-4:])[1]} {parts[1]}")
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {r[0]: slow_hits(r[1], items) for r in docs.collect()}
    read = lambda df: {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in df.collect()}
    hits = decontaminate.contamination(docs, benchmark)
    assert read(hits) == want
    assert {r["id"] for r in hits.where("contaminated").collect()} == {k for k, (n, h, _) in want.items() if h and 20 * h >= n}
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 150)  # the benchmark in several blocks gives the same result
    assert read(decontaminate.contamination(docs, benchmark)) == want
    assert read(decontaminate.contamination(docs, benchmark.limit(0))) == {k: (n, 0, []) for k, (n, _, _) in want.items()}
    assert decontaminate.contamination(no_documents, benchmark).count() == 0
    same = docs.unionByName(docs).selectExpr("if(doc_id < 105, null, doc_id) doc_id", "text")  # each row keeps its own result
    rows = lambda df: sorted((r["n_words"], r["n_hit"], r["items"]) for r in df.collect())
    assert rows(decontaminate.contamination(same, benchmark)) == sorted(2 * [*want.values()])


def test_query_columns_match_brute_force(spark, sf0001):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    windows = defaultdict(set)
    for item, text in items:
        words = slow_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    sizes = {len(w) for w in windows}
    got = {r["doc_id"]: r for r in queries.find_benchmark_passages(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert got.keys() == {d["doc_id"] for d in docs}
    for doc in docs:
        words, hit, found = slow_words(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        row = got[doc["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(found))
        assert row["items_sha256"] == sha256(",".join(sorted(found)).encode()).hexdigest()
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
