"""Casts that give NULL instead of raising under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType


def to_whole_int(col: Column, dtype: DataType) -> Column:
    """An int when the value is a whole number in int range, else NULL."""
    if isinstance(dtype, IntegralType):
        return col.try_cast("int")
    if isinstance(dtype, StringType):
        col = col.try_cast("double")
    elif not isinstance(dtype, FractionalType):
        return col.try_cast("int")
    return F.when(F.floor(col) == col, col.try_cast("int"))


def to_double(col: Column) -> Column:
    """Parse or widen to double; failures, NaN and infinities become NULL."""
    value = col.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
