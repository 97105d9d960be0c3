"""The coffee-chain analyses: state and area sales, margins, budgets, growth and peers.

Every analysis takes the four raw tables (``CoffeeTables``) and returns a DataFrame with
its declared output columns. Joins are inner over rows as given: facts join ``area_codes``
on ``area_id``, areas join ``states`` on ``state_id`` and facts join ``coffee_products`` on
``product_id``; unmatched rows drop. States, areas and products are unique on their ids,
so facts are first summed at the grain of the join keys (``operators.rollup``) and only the
sums are joined. States, products and customers are grouped by *name*, so namesakes merge.

A drill-down analysis accepts the selection it drills into; when none is passed it computes
the selection itself, so each analysis can run alone or inside a report run that stores
each selection first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.numeric import (
    above_mean,
    below_mean,
    exceeds_multiple,
    pct,
    ratio_exceeds,
    round_ratio,
)
from starledger.operators.periods import growth, pivot_values
from starledger.operators.rollup import rollup
from starledger.operators.selection import (
    drill_down,
    largest_first,
    shape,
    smallest_first,
    top_n,
    top_ranked,
)
from starledger.sources.tables import CoffeeTables

Y0, Y1 = 2012, 2013


def _years(y0: int, y1: int) -> dict[str, int]:
    return {"y0": y0, "y1": y1}


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def located(df: DataFrame, t: CoffeeTables) -> DataFrame:
    """Attach ``state_id``, ``state_name`` and ``market`` through the area of each row."""
    return df.join(t.area_codes, "area_id").join(t.states, "state_id")


def located_areas(df: DataFrame, t: CoffeeTables) -> DataFrame:
    """Sums per area with the name of its state; an area listed twice counts twice."""
    sums = [c for c in df.columns if c != "area_id"]
    return located(df, t).groupBy("area_id", "state_name").agg(*(F.sum(c).alias(c) for c in sums))


def with_product(df: DataFrame, t: CoffeeTables) -> DataFrame:
    return df.join(t.coffee_products, "product_id")


def listed_areas(df: DataFrame, t: CoffeeTables) -> DataFrame:
    """Keep rows whose area is listed (an inner join to a table unique on ``area_id``)."""
    return df.join(t.area_codes.select("area_id"), "area_id", "left_semi")


def areas_of_states(t: CoffeeTables, state_names: DataFrame) -> DataFrame:
    """(area_id, state_name) of every state row whose name is in ``state_names``."""
    states = drill_down(t.states, state_names, ["state_name"])
    return t.area_codes.join(states, "state_id").select("area_id", "state_name")


def state_totals(t: CoffeeTables, measures: list[str]) -> DataFrame:
    """All-year sums of ``measures`` per state name."""
    per_area = located(rollup(t.coffee_facts, ["area_id"], measures), t)
    return per_area.groupBy("state_name").agg(*[F.sum(m).alias(m) for m in measures])


# --- state and area means -------------------------------------------------------------


def state_area_means(t: CoffeeTables, y1: int = Y1) -> DataFrame:
    """Per state name, the sum and count of its areas' ``y1`` sales totals.

    Carries the mean as (sum, count), so a later comparison against a multiple of the
    mean is exact.
    """
    per_area = located(
        rollup(t.coffee_facts, ["area_id"], ["sales"], years={"y": y1}, only_years=True), t
    )
    return per_area.groupBy("state_name").agg(
        F.sum("sales_y").alias("sales_total"), F.count("sales_y").alias("areas")
    )


def state_avg_area_sales(t: CoffeeTables, y1: int = Y1, means: DataFrame | None = None) -> DataFrame:
    """Mean, per state name, of its areas' total ``y1`` sales (unrounded)."""
    means = state_area_means(t, y1) if means is None else means
    means = means.withColumn("state_avg", _mean("sales_total", "areas"))
    return shape(means, "state_name string, state_avg double")


def areas_above_state_avg(
    t: CoffeeTables,
    means: DataFrame | None = None,
    y1: int = Y1,
    factor: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Areas whose all-year sales exceed ``factor`` times their state's mean ``y1`` area sales.

    The comparison uses the unrounded mean; the mean is shown rounded to 2 places.
    """
    means = state_area_means(t, y1) if means is None else means
    areas = located(rollup(t.coffee_facts, ["area_id"], ["sales"]), t).select(
        "area_id", "state_name", F.col("sales").alias("area_sales")
    )
    out = (
        areas.join(means, "state_name")
        .where(exceeds_multiple("area_sales", "sales_total", "areas", factor))
        .withColumn("state_avg", round_ratio("sales_total", "areas", digits=2, input_scale=2))
        .orderBy("state_name")
    )
    return shape(out, "area_id bigint, state_name string, state_avg decimal(38,2), "
                      "area_sales decimal(38,2)")


# --- product margins and lines --------------------------------------------------------


def high_margin_products(t: CoffeeTables, min_pct: int = 15) -> DataFrame:
    """Product names whose all-year margin, rounded to 2 places, exceeds ``min_pct``."""
    per_product = with_product(rollup(t.coffee_facts, ["product_id"], ["sales", "profit"]), t)
    out = (
        per_product.groupBy("product_name")
        .agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("profit"))
        .withColumn("margin_pct", pct("profit", "total_sales"))
        .where(F.col("margin_pct") > min_pct)
        .orderBy(F.col("total_sales").desc_nulls_first())
    )
    return shape(out, "product_name string, total_sales decimal(38,2), margin_pct decimal(38,2)")


def product_line_dominance(t: CoffeeTables, y0: int = Y0, factor: int = 2) -> DataFrame:
    """Areas where ``y0`` Leaves profit exceeds ``factor`` times Beans profit.

    An area missing either line drops; a Beans loss lowers the bar.
    """
    lines = line_profit(t, by_year=False, years={"y": y0})
    out = lines.where(F.col("leaves_profit") > F.col("beans_profit") * factor)
    return shape(out, "area_id bigint, beans_profit decimal(38,2), leaves_profit decimal(38,2)")


def line_profit(t: CoffeeTables, by_year: bool, years: dict[str, int] | None = None) -> DataFrame:
    """Beans and Leaves profit side by side per listed area (and calendar year)."""
    only = years is not None
    sums = rollup(
        t.coffee_facts, ["area_id", "product_id"], ["profit"], by_year=by_year,
        years=years, only_years=only,
    )
    profit = "profit_y" if only else "profit"
    keys = ["area_id"] + (["fact_year"] if by_year else [])
    joined = with_product(sums.join(t.area_codes.select("area_id"), "area_id"), t)
    return pivot_values(joined, keys, "product_line", profit,
                        {"beans_profit": "Beans", "leaves_profit": "Leaves"})


def area_line_profit_pivot(t: CoffeeTables) -> DataFrame:
    """Per listed area and calendar year, Beans and Leaves profit side by side."""
    return shape(line_profit(t, by_year=True),
                 "area_id bigint, fact_year int, beans_profit decimal(38,2), "
                 "leaves_profit decimal(38,2)")


# --- declining profit -----------------------------------------------------------------


def top_profit_decline_areas(t: CoffeeTables, y0: int = Y0, y1: int = Y1, n: int = 5) -> DataFrame:
    """The ``n`` areas with the largest ``y0`` to ``y1`` profit drop (ties to the lower id).

    Candidates need a non-zero ``y0`` profit and a different ``y1`` profit; a decline may
    be negative when no area declines.
    """
    per_area = located_areas(
        rollup(t.coffee_facts, ["area_id"], ["profit"], years=_years(y0, y1), only_years=True), t
    )
    candidates = per_area.where(
        (F.col("profit_y0") != 0)
        & F.col("profit_y1").isNotNull()
        & (F.col("profit_y1") != F.col("profit_y0"))
    ).withColumn("decline", F.col("profit_y0") - F.col("profit_y1"))
    out = top_n(candidates, [F.col("decline").desc()], n, ["area_id"])
    return shape(out, "area_id bigint, state_name string, profit_y0 decimal(38,2), "
                      "profit_y1 decimal(38,2), decline decimal(38,2)")


def declining_products_in_areas(
    t: CoffeeTables, areas: DataFrame | None = None, y0: int = Y0, y1: int = Y1
) -> DataFrame:
    """Within the selected areas, products whose profit fell from ``y0`` to ``y1``."""
    areas = top_profit_decline_areas(t, y0, y1) if areas is None else areas
    areas = areas.select("area_id", "state_name")
    facts = drill_down(t.coffee_facts, areas, ["area_id"])
    sums = with_product(
        rollup(facts, ["area_id", "product_id"], ["profit"], years=_years(y0, y1),
               only_years=True), t
    )
    out = (
        sums.groupBy("area_id", "product_name")
        .agg(F.sum("profit_y0").alias("p0"), F.sum("profit_y1").alias("p1"))
        .withColumn("decline", F.col("p0") - F.col("p1"))
        .where(F.col("decline") > 0)
        .join(areas, "area_id")
        .orderBy(F.col("area_id"), F.col("decline").desc())
    )
    return shape(out, "area_id bigint, state_name string, product_name string, "
                      "decline decimal(38,2)")


# --- budgets --------------------------------------------------------------------------


def states_over_budget(t: CoffeeTables, n: int = 5) -> DataFrame:
    """The ``n`` states beating budget on both profit and sales, widest profit excess first."""
    sums = state_totals(t, ["profit", "budget_profit", "sales", "budget_sales"])
    candidates = sums.select(
        "state_name",
        (F.col("profit") - F.col("budget_profit")).alias("profit_diff"),
        (F.col("sales") - F.col("budget_sales")).alias("sales_diff"),
    ).where((F.col("profit_diff") > 0) & (F.col("sales_diff") > 0))
    out = top_n(candidates, [F.col("profit_diff").desc()], n, ["state_name"])
    return shape(out, "state_name string, profit_diff decimal(38,2), sales_diff decimal(38,2)")


def areas_over_budget(
    t: CoffeeTables,
    states: DataFrame | None = None,
    min_profit_pct: int = 20,
    min_sales_pct: int = 15,
) -> DataFrame:
    """Areas of the selected states whose profit and sales beat budget by the given
    percentages, strictly and unrounded; a zero budget fails, a negative one flips the sign."""
    states = states_over_budget(t) if states is None else states
    areas = areas_of_states(t, states)
    facts = drill_down(t.coffee_facts, areas, ["area_id"])
    sums = rollup(facts, ["area_id"], ["profit", "budget_profit", "sales", "budget_sales"])
    out = (
        sums.join(areas, "area_id")
        .withColumn("profit_diff", F.col("profit") - F.col("budget_profit"))
        .withColumn("sales_diff", F.col("sales") - F.col("budget_sales"))
        .where(
            ratio_exceeds("profit_diff", "budget_profit", min_profit_pct)
            & ratio_exceeds("sales_diff", "budget_sales", min_sales_pct)
        )
        .withColumn("profit_diff_pct", pct("profit_diff", "budget_profit"))
        .withColumn("sales_diff_pct", pct("sales_diff", "budget_sales"))
        .orderBy("state_name")
    )
    return shape(out, "state_name string, area_id bigint, budget_profit decimal(38,2), "
                      "profit_diff decimal(38,2), budget_sales decimal(38,2), "
                      "sales_diff decimal(38,2), profit_diff_pct decimal(38,2), "
                      "sales_diff_pct decimal(38,2)")


def budget_variance_by_market_year(t: CoffeeTables) -> DataFrame:
    """Per market and calendar year, actual against budget for sales and profit."""
    measures = ["sales", "budget_sales", "profit", "budget_profit"]
    sums = located(rollup(t.coffee_facts, ["area_id"], measures, by_year=True), t)
    out = (
        sums.groupBy("market", "fact_year")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumn("sales_diff_pct", pct(F.col("sales") - F.col("budget_sales"), "budget_sales"))
        .withColumn("profit_diff_pct",
                    pct(F.col("profit") - F.col("budget_profit"), "budget_profit"))
    )
    return shape(out, "market string, fact_year int, sales decimal(38,2), "
                      "budget_sales decimal(38,2), profit decimal(38,2), "
                      "budget_profit decimal(38,2), sales_diff_pct decimal(38,2), "
                      "profit_diff_pct decimal(38,2)")


# --- growth by market -----------------------------------------------------------------


def market_product_cells(t: CoffeeTables, measures: list[str], y0: int, y1: int) -> DataFrame:
    """Yearly cells per (market, product_type, product_name) over facts of any year."""
    sums = rollup(t.coffee_facts, ["area_id", "product_id"], measures, years=_years(y0, y1))
    return with_product(located(sums, t), t)


def _growth_by(t, group: str, measure: str, y0: int, y1: int) -> DataFrame:
    cells = market_product_cells(t, [measure], y0, y1)
    return cells.groupBy("market", group).agg(
        F.sum(f"{measure}_y1").alias("m1"), F.sum(f"{measure}_y0").alias("m0")
    ).withColumn(f"{measure}_growth", growth("m1", "m0"))


def top_profit_growth_products(
    t: CoffeeTables, y0: int = Y0, y1: int = Y1, k: int = 3
) -> DataFrame:
    """Per market, product names ranked in the top ``k`` by profit growth.

    A name missing a year has NULL growth, which ranks as the largest value.
    """
    cand = _growth_by(t, "product_name", "profit", y0, y1)
    out = top_ranked(cand, "profit_growth", k, ["market"])
    return shape(out, "market string, product_name string, profit_growth decimal(38,2), rank int")


def top_sales_growth_types(t: CoffeeTables, y0: int = Y0, y1: int = Y1, k: int = 2) -> DataFrame:
    """Per market, product types ranked in the top ``k`` by sales growth (NULL largest)."""
    cand = _growth_by(t, "product_type", "sales", y0, y1)
    out = top_ranked(cand, "sales_growth", k, ["market"])
    return shape(out, "market string, product_type string, sales_growth decimal(38,2), rank int")


def product_growth_in_top_types(
    t: CoffeeTables, pairs: DataFrame | None = None, y0: int = Y0, y1: int = Y1
) -> DataFrame:
    """Sales growth of every product name within the selected (market, type) pairs."""
    pairs = top_sales_growth_types(t, y0, y1) if pairs is None else pairs
    cells = drill_down(market_product_cells(t, ["sales"], y0, y1), pairs,
                       ["market", "product_type"])
    out = (
        cells.groupBy("market", "product_type", "product_name")
        .agg(F.sum("sales_y1").alias("s1"), F.sum("sales_y0").alias("s0"))
        .withColumn("sales_growth", growth("s1", "s0"))
        .orderBy("market", "product_type", largest_first("sales_growth"))
    )
    return shape(out, "market string, product_type string, product_name string, "
                      "sales_growth decimal(38,2)")


def market_product_year_comparison(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Per market, product type and name: both years' sales and profit and their growth."""
    cells = market_product_cells(t, ["sales", "profit"], y0, y1)
    names = ["sales_y0", "sales_y1", "profit_y0", "profit_y1"]
    out = (
        cells.groupBy("market", "product_type", "product_name")
        .agg(*[F.sum(c).alias(c) for c in names])
        .withColumn("sales_growth", growth("sales_y1", "sales_y0"))
        .withColumn("profit_growth", growth("profit_y1", "profit_y0"))
    )
    return shape(out, "market string, product_type string, product_name string, "
                      "sales_y0 decimal(38,2), sales_y1 decimal(38,2), "
                      "sales_growth decimal(38,2), profit_y0 decimal(38,2), "
                      "profit_y1 decimal(38,2), profit_growth decimal(38,2)")


# --- marketing and margin by state ----------------------------------------------------


def state_ratios(t: CoffeeTables) -> DataFrame:
    """Per state name: rounded marketing and margin percentages of all-year sales."""
    sums = state_totals(t, ["sales", "profit", "marketing_cost"])
    return sums.select(
        "state_name",
        pct("marketing_cost", "sales").alias("marketing_pct"),
        pct("profit", "sales").alias("margin_pct"),
    )


def lowest_marketing_states(t: CoffeeTables, n: int = 5) -> DataFrame:
    """The ``n`` states with the lowest rounded marketing percentage (NULL last)."""
    out = top_n(state_ratios(t), [smallest_first("marketing_pct")], n, ["state_name"])
    return shape(out, "state_name string, marketing_pct decimal(38,2)")


def highest_margin_states(t: CoffeeTables, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest rounded margin percentage (NULL first)."""
    out = top_n(state_ratios(t), [largest_first("margin_pct")], n, ["state_name"])
    return shape(out, "state_name string, margin_pct decimal(38,2)")


def highest_marketing_states(t: CoffeeTables, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest rounded marketing percentage, with their margin."""
    out = top_n(state_ratios(t), [largest_first("marketing_pct")], n, ["state_name"])
    return shape(out, "state_name string, marketing_pct decimal(38,2), margin_pct decimal(38,2)")


def least_marketed_products(
    t: CoffeeTables, states: DataFrame | None = None, k: int = 3
) -> DataFrame:
    """In the selected states, product names ranked in the lowest ``k`` by marketing cost,
    ties kept; the rank is not output."""
    states = highest_margin_states(t) if states is None else states
    areas = areas_of_states(t, states)
    facts = drill_down(t.coffee_facts, areas, ["area_id"])
    sums = with_product(
        rollup(facts, ["area_id", "product_id"], ["marketing_cost"]).join(areas, "area_id"), t
    )
    cand = sums.groupBy("state_name", "product_name").agg(
        F.sum("marketing_cost").alias("marketing_cost")
    )
    out = top_ranked(cand, "marketing_cost", k, ["state_name"], descending=False).orderBy(
        "state_name", smallest_first("marketing_cost")
    )
    return shape(out, "state_name string, product_name string, marketing_cost decimal(38,2)")


def avg_state_margin(t: CoffeeTables) -> DataFrame:
    """Unweighted mean over state names of their rounded margin percentages."""
    out = state_ratios(t).agg(_mean_margin(F.sum("margin_pct"), F.count("margin_pct")))
    return shape(out, "avg_margin_pct double")


def _mean_margin(total: Column, count: Column) -> Column:
    """Unrounded: a decimal mean would be cut to a few places."""
    return F.when(count > 0, total.cast("double") / count).alias("avg_margin_pct")


def marketing_cost_justification(t: CoffeeTables, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest marketing percentage, and whether their margin is above
    the mean margin of all states (compared exactly)."""
    mean = state_ratios(t).agg(F.sum("margin_pct").alias("total"), F.count("margin_pct").alias("states"))
    total, states = mean.select("total").scalar(), mean.select("states").scalar()
    out = highest_marketing_states(t, n).select(
        "*", _mean_margin(total, states), (F.col("margin_pct") * states > total).alias("justified"))
    return shape(out, "state_name string, marketing_pct decimal(38,2), margin_pct decimal(38,2), "
                      "avg_margin_pct double, justified boolean")


def low_margin_areas(t: CoffeeTables, states: DataFrame | None = None,
                     max_pct: int = 25) -> DataFrame:
    """Areas of the selected states whose rounded margin is under ``max_pct``."""
    states = highest_marketing_states(t) if states is None else states
    areas = areas_of_states(t, states)
    facts = drill_down(t.coffee_facts, areas, ["area_id"])
    out = (
        rollup(facts, ["area_id"], ["sales", "profit", "marketing_cost"])
        .join(areas, "area_id")
        .withColumn("marketing_pct", pct("marketing_cost", "sales"))
        .withColumn("margin_pct", pct("profit", "sales"))
        .where(F.col("margin_pct") < max_pct)
        .orderBy("state_name", largest_first("marketing_pct"))
    )
    return shape(out, "state_name string, area_id bigint, marketing_pct decimal(38,2), "
                      "margin_pct decimal(38,2)")


def state_scorecard(t: CoffeeTables) -> DataFrame:
    """Per state name: all-year actuals, budget variances, margin and marketing percentages."""
    measures = ["sales", "profit", "marketing_cost", "budget_sales", "budget_profit"]
    out = (
        state_totals(t, measures)
        .withColumn("profit_diff", F.col("profit") - F.col("budget_profit"))
        .withColumn("sales_diff", F.col("sales") - F.col("budget_sales"))
        .withColumn("margin_pct", pct("profit", "sales"))
        .withColumn("marketing_pct", pct("marketing_cost", "sales"))
    )
    return shape(out, "state_name string, sales decimal(38,2), profit decimal(38,2), "
                      "marketing_cost decimal(38,2), budget_sales decimal(38,2), "
                      "budget_profit decimal(38,2), profit_diff decimal(38,2), "
                      "sales_diff decimal(38,2), margin_pct decimal(38,2), "
                      "marketing_pct decimal(38,2)")


# --- area profit against the mean area ------------------------------------------------


def _area_profit_vs_mean(t: CoffeeTables, y0: int, y1: int, test) -> DataFrame:
    """Listed areas whose profit passes ``test`` against the mean area profit in both years.

    The yearly means come from the fact table alone (listed areas or not); each is an
    uncorrelated scalar subquery, evaluated once and compared by cross-multiplying.
    """
    per_area = rollup(t.coffee_facts, ["area_id"], ["profit"], years=_years(y0, y1),
                      only_years=True)
    means = per_area.agg(
        F.sum("profit_y0").alias("t0"), F.count("profit_y0").alias("c0"),
        F.sum("profit_y1").alias("t1"), F.count("profit_y1").alias("c1"),
    )
    t0, c0, t1, c1 = (means.select(c).scalar() for c in ("t0", "c0", "t1", "c1"))
    return located(per_area, t).where(
        test("profit_y0", t0, c0) & test("profit_y1", t1, c1)
    )


def persistently_weak_areas(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Areas whose profit was below the mean area profit in both years."""
    out = _area_profit_vs_mean(t, y0, y1, below_mean)
    return shape(out, "area_id bigint, state_name string")


def areas_above_mean_profit_both_years(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Areas whose profit was above the mean area profit in both years, with both sums."""
    out = _area_profit_vs_mean(t, y0, y1, above_mean)
    return shape(out, "area_id bigint, state_name string, profit_y0 decimal(38,2), "
                      "profit_y1 decimal(38,2)")


def weak_area_sales_change(
    t: CoffeeTables, areas: DataFrame | None = None, y0: int = Y0, y1: int = Y1
) -> DataFrame:
    """Sales change from ``y0`` to ``y1`` of every selected area, increases included."""
    areas = persistently_weak_areas(t, y0, y1) if areas is None else areas
    areas = areas.select("area_id", "state_name")
    facts = drill_down(t.coffee_facts, areas, ["area_id"])
    out = (
        listed_areas(rollup(facts, ["area_id"], ["sales"], years=_years(y0, y1),
                            only_years=True), t)
        .join(areas, "area_id")
        .withColumn("sales_diff", F.col("sales_y1") - F.col("sales_y0"))
        .withColumn("change_pct", pct("sales_diff", "sales_y0"))
        .orderBy(smallest_first("change_pct"))
    )
    return shape(out, "area_id bigint, state_name string, sales_y0 decimal(38,2), "
                      "sales_y1 decimal(38,2), sales_diff decimal(38,2), "
                      "change_pct decimal(38,2)")


def steepest_weak_area_declines(t: CoffeeTables, n: int = 5, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """The ``n`` persistently weak areas whose sales fell by the largest percentage."""
    fell = weak_area_sales_change(t, y0=y0, y1=y1).where(F.col("change_pct") < 0)
    return top_n(fell, [smallest_first("change_pct")], n, ["area_id"])


def strong_area_sales_growth(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Percentage sales change of the areas with above-mean profit in both years."""
    strong = areas_above_mean_profit_both_years(t, y0, y1).select("area_id")
    out = drill_down(area_sales_growth(t, y0, y1), strong, ["area_id"]).orderBy(largest_first("change_pct"))
    return shape(out, "area_id bigint, state_name string, sales_y0 decimal(38,2), "
                      "sales_y1 decimal(38,2), change_pct decimal(38,2)")


def area_sales_growth(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Percentage sales change of every area with sales in both years."""
    out = (
        located_areas(rollup(t.coffee_facts, ["area_id"], ["sales"], years=_years(y0, y1),
                             only_years=True), t)
        .where(F.col("sales_y0").isNotNull() & F.col("sales_y1").isNotNull())
        .withColumn("change_pct", pct(F.col("sales_y1") - F.col("sales_y0"), "sales_y0"))
        .orderBy(largest_first("change_pct"))
    )
    return shape(out, "area_id bigint, state_name string, sales_y0 decimal(38,2), "
                      "sales_y1 decimal(38,2), change_pct decimal(38,2)")


def area_year_comparison(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Per area: both years' sales and profit with their percentage changes.

    Areas seen only in other years keep NULL cells; profit change is relative to the
    magnitude of the base year.
    """
    cells = located_areas(rollup(t.coffee_facts, ["area_id"], ["sales", "profit"],
                                 years=_years(y0, y1)), t)
    out = cells.withColumn(
        "sales_change_pct", pct(F.col("sales_y1") - F.col("sales_y0"), "sales_y0")
    ).withColumn(
        "profit_change_pct", pct(F.col("profit_y1") - F.col("profit_y0"), F.abs("profit_y0"))
    )
    return shape(out, "area_id bigint, state_name string, sales_y0 decimal(38,2), "
                      "sales_y1 decimal(38,2), profit_y0 decimal(38,2), "
                      "profit_y1 decimal(38,2), sales_change_pct decimal(38,2), "
                      "profit_change_pct decimal(38,2)")


def area_peer_benchmark(t: CoffeeTables, factor: Decimal = Decimal("1.1")) -> DataFrame:
    """Per year, each area's sales against the mean area sales of its state that year.

    The state means are aggregated (not windowed) and joined back: the joined side has one
    row per (year, state name), so a state with very many areas never lands in one task.
    """
    per_area = located(rollup(t.coffee_facts, ["area_id"], ["sales"], by_year=True), t).select(
        "fact_year", "area_id", "state_name", F.col("sales").alias("area_sales")
    )
    means = per_area.groupBy("fact_year", "state_name").agg(
        F.sum("area_sales").alias("sales_total"), F.count("area_sales").alias("areas")
    )
    out = (
        per_area.join(means, ["fact_year", "state_name"])
        .withColumn("state_avg", _mean("sales_total", "areas"))
        .withColumn("above", exceeds_multiple("area_sales", "sales_total", "areas", factor))
    )
    return shape(out, "fact_year int, area_id bigint, state_name string, "
                      "area_sales decimal(38,2), state_avg double, above boolean")


def coffee_facts_enriched(t: CoffeeTables) -> DataFrame:
    """Every fact with its area's state and market and its product attributes."""
    out = with_product(located(t.coffee_facts, t), t).withColumn(
        "fact_year", F.year("fact_date")
    )
    return shape(out, "area_id bigint, state_id bigint, state_name string, market string, "
                      "product_id bigint, product_name string, product_type string, "
                      "product_line string, fact_date timestamp_ntz, fact_year int, "
                      "sales decimal(18,2), profit decimal(18,2), "
                      "marketing_cost decimal(18,2), budget_sales decimal(18,2), "
                      "budget_profit decimal(18,2)")


def state_market_share(t: CoffeeTables) -> DataFrame:
    """Per market and calendar year, each state name's sales, its share of the market's
    sales and its rank within the market (ties share a rank).

    The market totals are aggregated and joined back on (market, year), NULL market a group;
    the ranking window holds one row per state name of a market and year.
    """
    per_state = (
        located(rollup(t.coffee_facts, ["area_id"], ["sales"], by_year=True), t)
        .groupBy("market", "fact_year", "state_name")
        .agg(F.sum("sales").alias("state_sales"))
    )
    totals = per_state.groupBy("market", "fact_year").agg(
        F.sum("state_sales").alias("market_sales")
    ).withColumnRenamed("market", "_market").withColumnRenamed("fact_year", "_year")
    joined = per_state.join(
        totals, F.col("market").eqNullSafe(F.col("_market")) & (F.col("fact_year") == F.col("_year"))
    )
    window = Window.partitionBy("market", "fact_year").orderBy(largest_first("state_sales"))
    out = (
        joined.withColumn("share_pct", pct("state_sales", "market_sales"))
        .withColumn("rank", F.rank().over(window))
    )
    return shape(out, "market string, fact_year int, state_name string, "
                      "state_sales decimal(38,2), market_sales decimal(38,2), "
                      "share_pct decimal(38,2), rank int")


def product_mix_shift(t: CoffeeTables, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Per state name, the Beans and Leaves shares of its ``y0`` and ``y1`` sales (rounded
    percentages of all its sales that year) and the shift of the Beans share in points."""
    cells = with_product(located(rollup(t.coffee_facts, ["area_id", "product_id"], ["sales"],
                                        years=_years(y0, y1), only_years=True), t), t)

    def line(name: str, cell: str):
        return F.sum(F.when(F.col("product_line") == name, F.col(cell)))

    sums = cells.groupBy("state_name").agg(
        line("Beans", "sales_y0").alias("b0"), line("Beans", "sales_y1").alias("b1"),
        line("Leaves", "sales_y0").alias("l0"), line("Leaves", "sales_y1").alias("l1"),
        F.sum("sales_y0").alias("t0"), F.sum("sales_y1").alias("t1"),
    )
    out = sums.select(
        "state_name",
        pct("b0", "t0").alias("beans_share_y0"), pct("b1", "t1").alias("beans_share_y1"),
        pct("l0", "t0").alias("leaves_share_y0"), pct("l1", "t1").alias("leaves_share_y1"),
    ).withColumn("beans_shift", F.col("beans_share_y1") - F.col("beans_share_y0"))
    return shape(out, "state_name string, beans_share_y0 decimal(38,2), "
                      "beans_share_y1 decimal(38,2), leaves_share_y0 decimal(38,2), "
                      "leaves_share_y1 decimal(38,2), beans_shift decimal(38,2)")


def area_budget_streaks(t: CoffeeTables) -> DataFrame:
    """Areas whose profit beat the profit budget in every calendar year they have facts,
    with the number of such years and the first and last of them. A year whose profit or
    budget sum is NULL does not count as beaten."""
    yearly = located(
        rollup(t.coffee_facts, ["area_id"], ["profit", "budget_profit"], by_year=True), t
    )
    beat = F.coalesce(F.col("profit") > F.col("budget_profit"), F.lit(False))
    out = (
        yearly.groupBy("area_id", "state_name")
        .agg(
            F.count(F.lit(1)).alias("years"),
            F.count_if(beat).alias("years_beaten"),
            F.min("fact_year").alias("first_year"),
            F.max("fact_year").alias("last_year"),
        )
        .where(F.col("years_beaten") == F.col("years"))
    )
    return shape(out, "area_id bigint, state_name string, years bigint, first_year int, "
                      "last_year int")
