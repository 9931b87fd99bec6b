"""Release-date parsing.

Release dates are stored as text at day, month or year precision. Two readings are
offered: a strict one that only accepts complete year-month-day dates inside the range
pandas can represent, and a lenient one that also accepts year-month and year alone.
Both reject surrounding white space, impossible calendar dates and year 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_PARTIAL = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?\z"


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """The date y-m-d if it is a real calendar date with year >= 1, else NULL (never raises)."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when((y >= 1) & (F.year(parsed) == y) & (F.month(parsed) == m) & (F.dayofmonth(parsed) == d), parsed)


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(col, pattern, idx), F.lit("")).try_cast("int")


def parse_strict_date(col: Column | str) -> Column:
    """Year-month-day only (month/day with or without a leading zero), years 1678-2261."""
    col = F.col(col) if isinstance(col, str) else col
    y, m, d = (_part(col, _FULL, i) for i in (1, 2, 3))
    ok = col.rlike(_FULL) & (y >= 1678) & (y <= 2261)
    return F.when(ok, _valid_date(y, m, d))


def parse_partial_date(col: Column | str) -> Column:
    """Year-month-day, year-month or year alone; missing parts become 1; year >= 1."""
    col = F.col(col) if isinstance(col, str) else col
    y = _part(col, _PARTIAL, 1)
    m = F.coalesce(_part(col, _PARTIAL, 2), F.lit(1))
    d = F.coalesce(_part(col, _PARTIAL, 3), F.lit(1))
    return F.when(col.rlike(_PARTIAL), _valid_date(y, m, d))
