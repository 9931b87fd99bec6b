"""Popularity by day, tables at a past moment, and profiles by day, against plain Python."""

import statistics
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from cadenza import schemas
from cadenza.operators.joins import key_violations
from cadenza.plans import history
from cadenza.sources.tables import read_catalog, read_table


def log_entries(spark, folder):
    entries = {r["change_id"]: r.asDict() for r in read_table(spark, folder, "catalog_changes").collect()}
    return sorted(entries.values(), key=lambda r: (r["loaded_at"], r["change_id"]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_popularity_by_day(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    log = log_entries(spark, folder)
    days = sorted({e["loaded_at"].date() for e in log})
    artists = {r["id"]: r for r in read_table(spark, folder, "artists").collect()}
    want = {}
    for artist, row in artists.items():
        own = [e for e in log if e["table_name"] == "artists" and e["id"] == artist]
        moves = [e for e in own if e["column_name"] == "popularity"]
        since = min((e["loaded_at"].date() for e in own if e["column_name"] == "id"), default=days[0])
        values = []
        for day in (d for d in days if d >= since):
            past = [e["new_number"] for e in moves if e["loaded_at"].date() <= day]
            values.append((day, past[-1] if past else moves[0]["old_number"] if moves else row["popularity"]))
        changes = [None] + [b - a if None not in (a, b) else None for (_, a), (_, b) in zip(values, values[1:])]
        sizes = [abs(c) for c in changes if c is not None]
        usual = sum(sizes) / len(sizes) if sizes else 0
        for (day, value), change in zip(values, changes):
            want[artist, day] = (row["name"], value, change, abs(change) / usual if change is not None and usual else None)
    got = {(r["id"], r["load_date"]): (r["name"], r["popularity"], r["change"], r["times_usual"]) for r in history.daily_popularity_trend(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:3] == want[k][:3] and got[k][3] == pytest.approx(want[k][3]) for k in want)


def test_restored_tables_undo_later_loads(spark, sf001, tmp_path):
    moment = datetime(2024, 2, 1, tzinfo=timezone.utc)
    undo = defaultdict(dict)
    for e in reversed(log_entries(spark, sf001)):
        if e["loaded_at"] >= moment.replace(tzinfo=e["loaded_at"].tzinfo):
            undo[e["table_name"], e["id"]][e["column_name"]] = e["old_text"], e["old_number"]
    report = {(r.table_name, r.id, r.column_name): r for r in history.restore_catalog(spark, sf001, str(tmp_path)).collect()}
    differences = 0
    for name, table in read_catalog(spark, sf001).items():
        kinds, restored = dict(table.dtypes), {r["id"]: r.asDict() for r in spark.read.parquet(str(tmp_path / name)).collect()}
        for row in table.collect():
            old, want = undo.get((name, row["id"]), {}), row.asDict()
            if "id" in old:
                assert row["id"] not in restored and report[name, row["id"], "id"].present_text == row["id"]
                differences += 1
                continue
            for column, (text, number) in old.items():
                if column in want:
                    want[column] = text if kinds[column] == "string" else {"true": True, "false": False}.get(text) if kinds[column] == "boolean" else number
            assert restored[row["id"]] == want
            for column in want:
                if want[column] != row[column]:
                    entry = report[name, row["id"], column]
                    values = (entry.present_text, entry.restored_text) if entry.present_number is entry.restored_number else (entry.present_number, entry.restored_number)
                    plain = lambda v: str(v).lower() if isinstance(v, bool) else v
                    assert values == (plain(row[column]), plain(want[column]))
                    differences += 1
    assert len(report) == differences > 0
    tables = {name: spark.read.parquet(str(tmp_path / name)) for name in schemas.CATALOG_ORDER}
    assert sorted(spark.read.parquet(str(tmp_path / "key_violations")).collect(), key=str) == sorted(key_violations(tables).collect(), key=str)


def test_restoring_does_not_shuffle_the_log_for_its_copies(spark, sf0001, tmp_path):
    plan = history.restore_catalog(spark, sf0001, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [change_id" not in plan


def test_profiles_by_day_match_the_stored_rows(spark, sf0001, tmp_path):
    got = {(r.crawl_date, r.table_name, r.column_name): r for r in history.catalog_profile_by_day(spark, sf0001, str(tmp_path)).collect()}
    days = sorted({k[0] for k in got})
    assert len(got) == len(days) * sum(len(s.fields) for s in schemas.CATALOG.values())
    for name, schema in schemas.CATALOG.items():
        loads = sorted(spark.read.parquet(str(tmp_path / "catalog" / "days" / name)).filter("reason is null").collect(), key=lambda r: r["crawl_date"])
        for day in days:
            rows = {r["id"]: r for r in loads if r["crawl_date"] <= day}.values()
            for field in schema.fields:
                values = sorted(r[field.name] for r in rows if r[field.name] is not None)
                entry = got[day, name, field.name]
                assert (entry.row_count, entry.non_null) == (len(rows), len(values))
                if values and field.dataType.simpleString() in ("int", "double"):
                    assert entry["mean"] == pytest.approx(statistics.fmean(values))
                    assert (entry["min"], entry["max"], entry["median"]) == (values[0], values[-1], values[(len(values) - 1) // 2])
                else:
                    assert entry["mean"] is entry["min"] is entry["max"] is entry["median"] is None
