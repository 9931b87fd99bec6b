"""Equal-width binning with histogram edge rules.

Bin i (1..n) covers [lo + (i-1)w, lo + iw) with w = (hi - lo) / n; the maximum falls in
the last bin. A constant column (lo = hi = v) is widened to [v - 0.5, v + 0.5], which puts
its values in the middle bin, as NumPy's histogram does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` given widened bounds; NULL for NULL values."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width).cast("int") + 1
    return F.when(value.isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def bin_edges(index: Column, lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    width = (hi - lo) / F.lit(float(bins))
    return lo + (index - 1) * width, lo + index * width
