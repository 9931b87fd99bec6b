"""Text expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, CR/LF, no-break spaces, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; inner text is unchanged.

    ``trim`` only removes ASCII spaces, so a regular expression with Unicode classes is used.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, F.lit(_OUTER_SPACE), F.lit(""))


def plain_name(col: Column | str) -> Column:
    """A name without regard to case, outer white space and Unicode form (composed or decomposed).

    Accents, inner spaces and everything else stay. Names of ASCII characters alone are not sent to Python.
    """
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        # Lower-casing can take a character apart, so the form is set afterwards. The Greek small sigma has two shapes.
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", n).lower().replace("ς", "σ")))

    name = strip_whitespace(col)
    return F.when(name.rlike(r"[^\x00-\x7F]"), composed(F.when(name.rlike(r"[^\x00-\x7F]"), name))).otherwise(F.lower(name))
