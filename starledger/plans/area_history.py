"""The monthly history of coffee areas: its gaps, and the budget it suggests for next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.numeric import in_years, pct
from starledger.operators.selection import shape
from starledger.sources.tables import CoffeeTables

RECENT_MONTHS = 12


def area_month_gaps(t: CoffeeTables) -> DataFrame:
    """Runs of months without any facts between an area's first and last month with facts."""
    covered = t.coffee_facts.select("area_id", F.trunc("fact_date", "month").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("area_id").orderBy("month"))
    months = F.months_between("month", "before").cast("int") - 1
    gaps = covered.withColumn("before", before).withColumn("months", months).where("months > 0").select(
        "area_id", F.add_months("before", 1).alias("gap_start"), F.add_months("month", -1).alias("gap_end"), "months")
    return shape(gaps, "area_id bigint, gap_start date, gap_end date, months int")


def area_budget_proposal(t: CoffeeTables) -> DataFrame:
    """Sales and profit budget of every listed area for each month of the year after the facts.

    A month's budget is the area's recent level, the mean of its last ``RECENT_MONTHS`` months
    with facts, plus what that calendar month usually lies above or below the area's mean month.
    A calendar month never seen gets the level alone. Differences, unlike ratios, also hold for
    areas that make a loss. Sales are never budgeted below zero. ``history_months`` tells on how
    many months a proposal rests: areas without facts get no amounts.
    """
    measures = ("sales", "profit")
    monthly = t.coffee_facts.groupBy("area_id", F.trunc("fact_date", "month").alias("month")).agg(
        *(F.sum(m).alias(m) for m in measures))
    latest = F.row_number().over(Window.partitionBy("area_id").orderBy(F.desc("month")))
    levels = monthly.withColumn("latest", latest).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("history_months"),
        *(F.avg(F.when(F.col("latest") <= RECENT_MONTHS, F.col(m))).alias(f"{m}_level") for m in measures),
        *(F.avg(m).alias(f"{m}_mean") for m in measures))
    usual = monthly.groupBy("area_id", F.month("month").alias("number")).agg(
        *(F.avg(m).alias(f"{m}_usual") for m in measures))
    next_year = t.coffee_facts.agg(F.year(F.max("fact_date")) + 1).scalar()
    wanted = t.area_codes.select("area_id").distinct().withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12))))
    sales, profit = (F.col(f"{m}_level") + F.coalesce(F.col(f"{m}_usual") - F.col(f"{m}_mean"), F.lit(0)) for m in measures)
    out = wanted.join(levels, "area_id", "left").join(usual, ["area_id", "number"], "left").select(
        "area_id", F.make_date(next_year, "number", F.lit(1)).alias("budget_month"),
        F.when(sales > 0, F.round(sales, 2)).when(sales <= 0, 0).alias("budget_sales"),
        F.round(profit, 2).alias("budget_profit"), F.coalesce("history_months", F.lit(0)).alias("history_months"))
    return shape(out, "area_id bigint, budget_month date, budget_sales decimal(18,2), "
                      "budget_profit decimal(18,2), history_months bigint")


def like_for_like_growth(t: CoffeeTables, y0: int = 2012, y1: int = 2013) -> DataFrame:
    """Sales growth per state, in total and over the area months that have facts in both years.

    Facts are summed per area and calendar month first, whatever their product.
    """
    facts = t.coffee_facts.where(in_years("fact_date", y0) | in_years("fact_date", y1))
    year = F.year("fact_date")
    months = facts.groupBy("area_id", F.month("fact_date").alias("month")).agg(
        *(F.sum(F.when(year == y, F.col("sales"))).alias(f"sales_y{i}") for i, y in enumerate((y0, y1))),
        (F.count_distinct(year) == 2).alias("both"))
    located = months.join(t.area_codes, "area_id").join(t.states.select("state_id", "state_name"), "state_id")
    like = {f"like_sales_y{i}": F.sum(F.when(F.col("both"), F.col(f"sales_y{i}"))) for i in (0, 1)}
    states = located.groupBy("state_name").agg(
        F.sum("sales_y0").alias("sales_y0"), F.sum("sales_y1").alias("sales_y1"),
        F.count_if("both").alias("comparable_months"), *(total.alias(name) for name, total in like.items()))
    growth = {f"{kind}growth_pct": pct(F.col(f"{kind}sales_y1") - F.col(f"{kind}sales_y0"), f"{kind}sales_y0") for kind in ("", "like_")}
    return shape(states.withColumns(growth), "state_name string, sales_y0 decimal(38,2), sales_y1 decimal(38,2), "
                 "growth_pct decimal(38,2), comparable_months bigint, like_sales_y0 decimal(38,2), "
                 "like_sales_y1 decimal(38,2), like_growth_pct decimal(38,2)")
