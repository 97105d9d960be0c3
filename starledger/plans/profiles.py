"""Profiles of raw tables: what each column holds before anybody relies on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.quality import union_all
from starledger.operators.selection import shape

_PROFILE = ("table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
            "distinct_count bigint, top_count bigint, min_value string, max_value string")


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: gaps, exact distinct values, the most frequent one's rows, and range.

    Values of all columns are counted in one pass, summed before they are shuffled, so that a value in
    a third of the rows is one row per task. The range goes by value, and is shown as text.
    """
    def each(*fields) -> F.Column:
        return F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), *(f(c) for f in fields)) for c in df.columns)))

    counts = df.select(each(lambda c: F.col(c).cast("string").alias("value"))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present, blank = F.col("value").isNotNull(), F.col("value").rlike(r"\A\p{IsWhite_Space}*\z")
    sums = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~present, F.col("n"))).alias("null_count"), F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(present, F.col("n"))).alias("top_count"))
    ranges = df.agg(*(f(c).cast("string").alias(f"{c}_{f.__name__}") for c in df.columns for f in (F.min, F.max))).select(
        each(lambda c: F.col(f"{c}_min").alias("min_value"), lambda c: F.col(f"{c}_max").alias("max_value"),
             lambda c: F.lit(df.schema[c].dataType.simpleString() == "string").alias("is_text")))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("row_count", "null_count", "distinct_count", "top_count")}
    out = ranges.join(sums, "column_name", "left").withColumns({
        **zero, "blank_count": F.when(F.col("is_text"), F.coalesce("blank_count", F.lit(0))), "table_name": F.lit(name)})
    return shape(out, _PROFILE)


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables in one."""
    return union_all([profile(df, name) for name, df in tables.items()])
