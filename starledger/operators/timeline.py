"""Running totals and last known values along a timeline, in two passes.

A plain window puts all rows of a key into one task, however many there are. Here the timeline is
cut into blocks (months, by default): the first pass works within each block, the second carries one
row per key and block over to the blocks after it. A key with a tenth of all rows is then spread
over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carried(df: DataFrame, keys: list[str], carry: dict[str, Column], onward) -> DataFrame:
    """Add to every row what the earlier blocks of its key amount to, as ``_before_<name>``."""
    blocks = df.groupBy(*keys, "_block").agg(*(c.alias(name) for name, c in carry.items()))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*(F.col(k).alias(f"_of_{k}") for k in [*keys, "_block"]),
                           *(onward(name).over(earlier).alias(f"_before_{name}") for name in carry))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_block"]]
    return df.join(before, same, "left").drop(*(f"_of_{k}" for k in [*keys, "_block"]))


def running_totals(df: DataFrame, keys: list[str], day: str, measures: list[str], block: Column | None = None) -> DataFrame:
    """Replace each measure by its sum over all rows of the key up to and including this ``day``.

    Expects one row per key and day; measures are not NULL.
    """
    df = df.withColumn("_block", F.trunc(day, "month") if block is None else block)
    within = Window.partitionBy(*keys, "_block").orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    found = _carried(df, keys, {m: F.sum(m) for m in measures}, F.sum)
    return found.withColumns({m: F.sum(m).over(within) + F.coalesce(f"_before_{m}", F.lit(0)) for m in measures}).select(*df.columns).drop("_block")


def latest_before(df: DataFrame, keys: list[str], at: str, value: Column, name: str, block: Column | None = None) -> DataFrame:
    """Add as ``name`` the ``value`` of the key's latest row with a strictly earlier time ``at``.

    ``value`` is a struct; among rows of one time the largest one counts. NULL if nothing is earlier.
    """
    seen = F.struct(F.col(at).alias("at"), value.alias("value"))
    df = df.withColumns({"_block": F.trunc(at, "month") if block is None else block, "_seen": seen,
                         "_micros": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at))})
    within = Window.partitionBy(*keys, "_block").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    found = _carried(df, keys, {"_seen": F.max("_seen")}, F.max)
    return found.withColumn(name, F.coalesce(F.max("_seen").over(within), "_before__seen")["value"]).drop(
        "_block", "_seen", "_micros", "_before__seen")
