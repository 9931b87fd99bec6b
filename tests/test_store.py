"""Keyed tables made of base files and changes: any sequence of upserts gives what rewriting the table gives."""

import random
from pathlib import Path

import pytest

from cadenza.operators.upsert import upsert_by_key
from cadenza.sources import store
from cadenza.sources.store import StoredTable

SCHEMA = "id string, n int, name string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def batch(spark, rnd, keys, size):
    return spark.createDataFrame([(f"k{i}", rnd.randrange(99), rnd.choice(["a", None])) for i in rnd.sample(range(keys), size)], SCHEMA)


def test_upserts_and_merges_equal_rewritten_tables(spark, tmp_path):
    rnd = random.Random(4)
    plain = batch(spark, rnd, 300, 200).union(spark.createDataFrame([("k1", 1, "twice"), ("k1", 1, "twice"), (None, 0, "no key")], SCHEMA))
    table = StoredTable.create(plain, str(tmp_path / "t"), bucket_rows=40)
    versions = []
    for size in (5, 40, 0, 80):
        new = batch(spark, rnd, 320, size)
        plain = spark.createDataFrame(upsert_by_key(plain, new).collect(), SCHEMA)
        table = table.upsert(new)
        assert rows_of(table.read()) == rows_of(plain)
        merged = table.compact()
        assert rows_of(merged.read()) == rows_of(plain)
        versions.append((merged.record, rows_of(plain)))
        table = merged
    opened = [StoredTable.open(spark, record) for record, _ in versions]
    assert any(len(t.base) > 1 and t.changes for t in opened)  # some buckets were merged before others
    assert [rows_of(t.read()) for t in opened] == [rows for _, rows in versions]  # every version stays readable
    assert not table.compact(folders=0).changes


def test_an_upsert_writes_its_batch_only(spark, tmp_path):
    table = StoredTable.create(spark.range(50_000).selectExpr("cast(id as string) id", "1 n", "uuid() name"), str(tmp_path / "t"))
    size = lambda: sum(f.stat().st_size for f in Path(tmp_path).rglob("*.parquet"))
    before = size()
    table = table.upsert(spark.createDataFrame([("7", 2, "new")], SCHEMA)).compact()
    assert size() - before < before / 50 and table.read().where("id = '7'").collect() == [("7", 2, "new")]
    assert table.read().count() == 50_000


def test_a_merge_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    table = StoredTable.create(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], SCHEMA), str(tmp_path / "t"))
    table = table.upsert(spark.createDataFrame([("b", 2, "z")], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_marker", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.compact()
    want = [("a", 1, "x"), ("b", 2, "z")]
    assert rows_of(StoredTable.open(spark, table.record).read()) == rows_of(table.compact().read()) == want


def test_an_empty_table_takes_rows(spark, tmp_path):
    table = StoredTable.create(spark.createDataFrame([], SCHEMA), str(tmp_path / "t"))
    assert table.read().count() == 0
    assert rows_of(table.upsert(spark.createDataFrame([("a", 1, None)], SCHEMA)).compact().read()) == [("a", 1, None)]
