"""Period comparisons: calendar-year pivots as conditional sums, and value pivots.

A pivot over a fixed list of values is one aggregation with ``sum(CASE ...)`` columns: a
single shuffle, where ``groupBy().pivot()`` plans two. An empty cell is NULL, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_cells(year_col: str, measures: list[str], years: dict[str, int]) -> list[Column]:
    """One ``sum`` per (measure, year): ``<measure>_<suffix>``, NULL when the year is absent."""
    return [
        F.sum(F.when(F.col(year_col) == y, F.col(m))).alias(f"{m}_{suffix}")
        for m in measures
        for suffix, y in years.items()
    ]


def pivot_years(
    df: DataFrame, keys: list[str], year_col: str, measures: list[str], years: dict[str, int]
) -> DataFrame:
    """Side-by-side yearly sums per group; groups seen only in other years keep NULL cells."""
    return df.groupBy(*keys).agg(*year_cells(year_col, measures, years))


def pivot_values(
    df: DataFrame, keys: list[str], col: str, measure: str, values: dict[str, str]
) -> DataFrame:
    """Sum of ``measure`` per listed value of ``col`` (output name -> exact value)."""
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(F.col(col) == v, F.col(measure))).alias(name) for name, v in values.items()]
    )


def growth(later: str, earlier: str) -> Column:
    """``later - earlier``; NULL when either year is missing."""
    return F.col(later) - F.col(earlier)
