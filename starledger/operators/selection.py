"""Selections: top-n cut-offs, rank-based top-k with ties, drill-downs, output shaping.

Two kinds of top-k exist. ``top_n`` returns at most ``n`` rows and breaks ties by
explicit tie keys; Spark plans it as ``TakeOrderedAndProject`` (each task keeps its own
n best rows, one small merge follows), so no full sort happens. ``top_ranked`` keeps ties
and may return more than ``k`` rows; with the rank filter directly above the window,
Spark inserts a ``WindowGroupLimit`` before the exchange, so only each task's leading
rows move, even for a global rank.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def largest_first(c: str | Column) -> Column:
    """Descending, NULL counting as larger than every value (so it comes first)."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_first()


def smallest_first(c: str | Column) -> Column:
    """Ascending, NULL counting as larger than every value (so it comes last)."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def top_n(df: DataFrame, order: list[Column], n: int, tie_keys: list[str]) -> DataFrame:
    """At most ``n`` rows by ``order``; rows tied at the cut go to the lower ``tie_keys``."""
    return df.orderBy(*order, *[F.col(k).asc_nulls_last() for k in tie_keys]).limit(n)


def top_ranked(
    df: DataFrame,
    by: str,
    k: int,
    partition_by: list[str] | None = None,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank by ``by`` (within ``partition_by``) is at most ``k``, ties kept.

    ``rank = 1 + number of rows with a larger value`` (``descending``) or a smaller one,
    NULL counting as larger than every value; ties share a rank and leave gaps, so more
    than ``k`` rows can come back.

    The ranking never gathers rows in one task: it ranks the *distinct* values with their
    row counts, keeps at most ``k`` leading values per group (Spark inserts a
    ``WindowGroupLimit`` before the exchange), and joins the ranked values back. A tie of
    millions of rows is then one counted value, and its rows stay spread over the tasks.
    """
    keys = list(partition_by or [])
    order = F.col(by).desc_nulls_first() if descending else F.col(by).asc_nulls_last()
    window = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order)
    values = df.groupBy(*keys, by).agg(F.count(F.lit(1)).alias("_ties"))
    leading = values.withColumn("_place", F.dense_rank().over(window)).where(F.col("_place") <= k)
    before = F.sum("_ties").over(window.rowsBetween(Window.unboundedPreceding, -1))
    ranked = leading.select(
        *[F.col(c).alias(f"_ranked_{c}") for c in keys + [by]],
        (F.coalesce(before, F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    if not keys:
        ranked = F.broadcast(ranked)  # at most k rows
    on = [F.col(c).eqNullSafe(F.col(f"_ranked_{c}")) for c in keys + [by]]
    return df.join(ranked, on, "inner").drop(*[f"_ranked_{c}" for c in keys + [by]])


def drill_down(detail: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Restrict ``detail`` to the key values of an earlier selection.

    A semi-join never multiplies detail rows, whatever repeats the selection has, and
    NULL keys match nothing. A stored selection is small and known by size, so Spark
    broadcasts it and the detail side is never shuffled for it.
    """
    return detail.join(selection.select(*keys), on=keys, how="left_semi")


_SPEC = re.compile(r"(\w+)\s+(\w+(?:\(\s*\d+\s*,\s*\d+\s*\))?)")


def shape(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast the output columns, e.g. ``"area_id bigint, share decimal(38,2)"``."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in _SPEC.findall(spec)])
