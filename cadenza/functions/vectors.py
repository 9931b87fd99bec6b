"""Vector math on fixed-length feature lists.

Vectors are kept as separate double columns, and distances are written as plain
arithmetic over them, so they stay inside whole-stage code generation (higher-order
array functions are interpreted).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def squared_distance(a: list[Column], b: list[Column]) -> Column:
    return _sum([(x - y) * (x - y) for x, y in zip(a, b)])


def euclidean_distance(a: list[Column], b: list[Column]) -> Column:
    """sqrt(sum((a_i - b_i)^2))."""
    return F.sqrt(squared_distance(a, b))


def dot(a: list[Column], b: list[Column]) -> Column:
    return _sum([x * y for x, y in zip(a, b)])


def norm(a: list[Column]) -> Column:
    return F.sqrt(dot(a, a))


def cosine_similarity(a: list[Column], b: list[Column]) -> Column:
    """a.b / (|a| |b|), and 0 when either norm is 0."""
    return F.coalesce(F.try_divide(dot(a, b), norm(a) * norm(b)), F.lit(0.0))


def array_elements(arr: Column, n: int) -> list[Column]:
    return [arr.getItem(i) for i in range(n)]
