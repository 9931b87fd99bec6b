import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import archives, line_dedup, token_scan
from cadenza.session import new_work_dir


def test_archives_give_back_every_page(spark):
    big, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    pages = [big, big, big, "small", "small", tricky, tricky, None, "", "\r\n\r\n", "z" * 999, "z" * 999, "z" * 1000, "z" * 1000]
    rows = [(i, None if i % 4 == 1 else f"http://x/{i}\r\nA: b", p) for i, p in enumerate(pages)]
    path = new_work_dir(spark, "test-archive")
    archives.write_archive(spark.createDataFrame(rows, "id long, url string, payload string"), path, records_per_file=3)
    records = archives.read_archive(spark, path)
    got = {r["id"]: (r["type"], r["refers_to"], r["bytes"], r["digest"]) for r in archives.resolve_revisits(records).collect()}
    want = {}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        last = max(k for k, p in enumerate(pages) if (p or "") == (page or ""))
        original = last if len(data) >= 1000 and last != i else None
        want[i] = ("revisit" if original else "response", original, len(data), hashlib.sha1(data).hexdigest())
    assert got == want
    stored = {r["record_id"]: bytes(r["payload"]).decode() for r in records.where("type = 'response'").collect()}
    assert stored == {f"<urn:record:{i}>": pages[i] or "" for i in want if want[i][0] == "response"}


def test_records_with_null_and_repeated_ids(spark):
    path = new_work_dir(spark, "test-archive")
    page = "p" * 1500
    rows = [(None, "u", page), (1, "u", page), (2, None, page), (2, None, page), (None, None, None)]
    archives.write_archive(spark.createDataFrame(rows, "id long, url string, payload string"), path)
    found = archives.resolve_revisits(archives.read_archive(spark, path)).collect()
    kinds = sorted((r["id"] or 0, r["type"], r["refers_to"], r["bytes"]) for r in found if r["id"] != 2)
    assert kinds == [(0, "response", None, 0), (0, "response", None, 1500), (1, "revisit", 2, 1500)]
    assert {(r["type"], r["bytes"]) for r in found if r["id"] == 2} == {("response", 1500)}


def test_archive_of_no_pages(spark):
    path = new_work_dir(spark, "test-archive")
    archives.write_archive(spark.createDataFrame([], "id long, url string, payload string"), path)
    assert archives.resolve_revisits(archives.read_archive(spark, path)).count() == 0


def test_token_counts_across_blocks(spark, tmp_path):
    rnd = random.Random(9)
    want = set()
    for name in "abc":
        sizes = [rnd.choice([0, 1, 2, 3, 40]) for _ in range(30)]
        tokens = [t for n in sizes for t in [7] * n + [0]]
        starts = np.r_[0, np.cumsum(np.array(sizes) + 1)]
        if name == "c":  # a last document without a separator
            tokens, sizes = tokens + [5, 5], [*sizes, 2]
        np.array(tokens, "<u2").tofile(tmp_path / f"{name}.bin")
        want |= {(name, i, int(starts[i]), n) for i, n in enumerate(sizes)}
    (tmp_path / "empty.bin").write_bytes(b"")
    for block in (1, 7, 1 << 20):
        rows = token_scan.count_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
        assert len(rows) == len(want)
        assert {(r["file"][-5], r["document"], r["start"], r["n_tokens"]) for r in rows} == want


def test_a_passage_inside_a_paragraph_is_cut_to_its_sentences(spark):
    passage = " ".join(f"{w}{i}." if i % 10 == 9 else f"{w}{i}" for i, w in enumerate("abcdefghij" * 6))
    texts = [f"one begins here. {passage} and it ends", f"another start, {passage} But it goes on."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert got == {0: texts[0], 1: f"another start, {passage.partition('. ')[0]}. But it goes on."}


def test_repeated_rows_count_as_one_document(spark):
    passage = "\n".join(" ".join(f"w{i}x{j}" for j in range(10)) for i in range(4))
    docs = spark.createDataFrame([(1, passage), (2, passage + "\nend"), (2, passage + "\nend"), (None, passage)], "doc_id long, text string")
    got = line_dedup.without_repeats(docs).select("doc_id", "text").collect()
    assert {tuple(r) for r in got} == {(1, ""), (2, "end"), (None, passage)} or {tuple(r) for r in got} == {(1, passage), (2, "end"), (None, passage)}
    assert len(got) == 4


def test_repeated_passages_go_once_and_offsets_fit(spark, odd_documents, no_documents):
    rnd = random.Random(10)
    line = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    long, first, second, short = line(30), line(13), line(14), line(5)
    texts = [f"{line(9)}\n{long}\n{short}", f"{short}\n{line(9)}\n{long.upper()}", f"{first}\n{second}", f"{line(3)}\n{first}\n  {second}\n{line(4)}",
             f"{long}\n{long}", first]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    got = {r["doc_id"]: (r["text"], [tuple(s) for s in r["removed"]]) for r in line_dedup.without_repeats(docs).collect()}
    lines = [t.split("\n") for t in texts]
    assert got[0] == (texts[0], []) and got[2] == (texts[2], []) and got[5] == (first, [])
    assert got[1][0] == "\n".join(lines[1][:2]) + "\n"
    assert got[3][0] == f"{lines[3][0]}\n{lines[3][3]}"
    assert got[4][0] == "" and got[4][1] == [(0, len(texts[4]))]
    for i, (_, removed) in got.items():
        assert all(texts[i][s:e] and (e == len(texts[i]) or texts[i][e] == "\n") for s, e in removed)
    odd = line_dedup.without_repeats(odd_documents).join(odd_documents.select("doc_id", F.col("text").alias("old")), "doc_id")
    assert odd.count() == odd_documents.count() and odd.where("not (text <=> old)").count() == 0
    assert line_dedup.without_repeats(no_documents).count() == 0
