"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6, rel: float = 1e-9) -> bool:
    """Equal as multisets; floats equal after rounding, or else within ``rel`` after sorting."""
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True
    if len(a) != len(b):
        return False
    # Values on a rounding boundary: pair the rows in a coarse order and compare with a tolerance.
    def key(r):
        return tuple((v is None, _norm(v, 3) if v is not None else 0) for v in r)
    na = sorted((tuple(_norm(v, 15) for v in r) for r in a), key=key)
    nb = sorted((tuple(_norm(v, 15) for v in r) for r in b), key=key)
    return all(_close(x, y, rel) for x, y in zip(na, nb))


def diff_rows(a: list[tuple], b: list[tuple], digits: int = 6, limit: int = 5):
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    return list((ca - cb).items())[:limit], list((cb - ca).items())[:limit]
