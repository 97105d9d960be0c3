"""Pre-aggregation of a fact table at the grain of its dimension keys.

The coffee dimensions are unique on their keys, so every fact joins at most one area,
state and product. Summing the facts by the join keys first and joining the sums is then
exactly the same as joining every fact and summing afterwards, while the rows that cross
the join shuffle shrink from raw facts to one per key (and year). Partial aggregation runs
map-side, so a hot key (one area holding a large share of all rows) collapses to a single
row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.numeric import calendar_year, in_years
from starledger.operators.periods import year_cells

MEASURES = ("sales", "profit", "marketing_cost", "budget_sales", "budget_profit")


def rollup(
    facts: DataFrame,
    keys: list[str],
    measures: list[str] | tuple[str, ...] = MEASURES,
    *,
    date_col: str = "fact_date",
    years: dict[str, int] | None = None,
    only_years: bool = False,
    by_year: bool = False,
    year_col: str = "fact_year",
) -> DataFrame:
    """Sum ``measures`` per ``keys``.

    ``years`` (suffix -> calendar year) adds one ``<measure>_<suffix>`` cell per year and
    measure; cells of years without rows are NULL. ``only_years`` first keeps the rows of
    those years, as a range the Parquet scan can push down; use it only where a group
    seen in other years alone would be dropped anyway. ``by_year`` adds the calendar year
    to the grouping instead.
    """
    if years and only_years:
        facts = facts.where(in_years(date_col, min(years.values()), max(years.values())))
    group = [F.col(k) for k in keys]
    if by_year:
        group.append(calendar_year(date_col).alias(year_col))
    if years:
        facts = facts.withColumn("_year", calendar_year(date_col))
        aggs = year_cells("_year", list(measures), years)
    else:
        aggs = [F.sum(m).alias(m) for m in measures]
    return facts.groupBy(*group).agg(*aggs)
