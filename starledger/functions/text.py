"""Comparing names: white space and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidied(column: str) -> Column:
    """No white space at the ends, one space for each run inside; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(column, r"\p{IsWhite_Space}+", " "))
    return F.when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
