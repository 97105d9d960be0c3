"""Report runs: every coffee or order analysis over one input, each result stored as a table.

A run keeps its tables in one catalog database below a shared folder (``TableStore``).
Selections are stored before the drill-downs that read them, so a drill-down starts from
the stored rows instead of recomputing its selection. A rerun after a stop overwrites what
the stopped run left and gives the same tables.

The coffee run first stores the facts summed per (area, product, month). Every coffee
analysis only sums measures over groups at least that coarse, so running all twenty on the
stored sums gives exactly the results over the raw facts, from far fewer rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.quality import union_all
from starledger.operators.rollup import MEASURES, rollup
from starledger.operators.selection import shape
from starledger.plans import coffee, orders, validation
from starledger.sources.schemas import VALIDATION_ORDER
from starledger.sources.tables import CoffeeTables, OrderTables, TableStore

COFFEE_ANALYSES = (
    "state_avg_area_sales", "areas_above_state_avg", "high_margin_products",
    "product_line_dominance", "top_profit_decline_areas", "declining_products_in_areas",
    "states_over_budget", "areas_over_budget", "top_profit_growth_products",
    "top_sales_growth_types", "product_growth_in_top_types", "lowest_marketing_states",
    "highest_margin_states", "least_marketed_products", "highest_marketing_states",
    "avg_state_margin", "low_margin_areas", "persistently_weak_areas",
    "weak_area_sales_change", "area_sales_growth",
)

ORDER_ANALYSES = (
    "return_rate", "returned_sales", "top_returning_customers", "top_customers",
    "all_category_buyers", "low_share_categories", "total_price_gap", "price_gap_by_manager",
    "products_with_digits", "top_products_in_year", "top_margin_products",
    "worst_selling_products",
)

#: Columns that say what a row of an order analysis is about.
NAMING = ("customer_name", "category", "product_name", "region", "manager")


def monthly_facts(t: CoffeeTables) -> DataFrame:
    """Facts summed per (area, product, fact date); repeated rows add up, NULLs stay NULL."""
    return rollup(t.coffee_facts, ["area_id", "product_id", "fact_date"], MEASURES).select(
        *t.coffee_facts.columns
    )


def coffee_report_run(t: CoffeeTables, store: TableStore, workers: int = 4) -> DataFrame:
    """Run the twenty coffee analyses in dependency order; returns (analysis, result_rows).

    Each chain (a selection, then its drill-down) runs in order; independent chains are
    submitted concurrently, so small jobs share the cluster instead of queueing.
    """
    facts = store.save(monthly_facts(t), "monthly_facts")
    t = CoffeeTables(t.states, t.area_codes, t.coffee_products, facts)
    save = store.save

    def state_means():
        means = save(coffee.state_area_means(t), "selection_state_area_means")
        save(coffee.state_avg_area_sales(t, means=means), "state_avg_area_sales")
        save(coffee.areas_above_state_avg(t, means=means), "areas_above_state_avg")

    def declines():
        decline = save(coffee.top_profit_decline_areas(t), "top_profit_decline_areas")
        save(coffee.declining_products_in_areas(t, areas=decline), "declining_products_in_areas")

    def budgets():
        over = save(coffee.states_over_budget(t), "states_over_budget")
        save(coffee.areas_over_budget(t, states=over), "areas_over_budget")

    def type_growth():
        pairs = save(coffee.top_sales_growth_types(t), "top_sales_growth_types")
        save(coffee.product_growth_in_top_types(t, pairs=pairs), "product_growth_in_top_types")

    def margins():
        margin = save(coffee.highest_margin_states(t), "highest_margin_states")
        save(coffee.least_marketed_products(t, states=margin), "least_marketed_products")

    def marketing():
        states = save(coffee.highest_marketing_states(t), "highest_marketing_states")
        save(coffee.low_margin_areas(t, states=states), "low_margin_areas")

    def weak_areas():
        weak = save(coffee.persistently_weak_areas(t), "persistently_weak_areas")
        selection = save(weak, "selection_weak_areas")
        save(coffee.weak_area_sales_change(t, areas=selection), "weak_area_sales_change")
        store.drop("selection_weak_areas")

    def single(name):
        return lambda: save(getattr(coffee, name)(t), name)

    chains = [state_means, declines, budgets, type_growth, margins, marketing, weak_areas] + [
        single(n) for n in ("high_margin_products", "product_line_dominance",
                            "top_profit_growth_products", "lowest_marketing_states",
                            "avg_state_margin", "area_sales_growth")
    ]
    run_concurrently(chains, workers)
    return result_rows(store, COFFEE_ANALYSES)


def orders_report_run(t: OrderTables, store: TableStore, workers: int = 4) -> DataFrame:
    """Run the twelve order analyses over the raw tables; returns (analysis, result_rows)."""

    def one(name: str) -> Callable[[], DataFrame]:
        analysis: Callable[[OrderTables], DataFrame] = getattr(orders, name)
        return lambda: store.save(analysis(t), name)

    run_concurrently([one(n) for n in ORDER_ANALYSES], workers)
    return result_rows(store, ORDER_ANALYSES)


def orders_warehouse_run(t: OrderTables, store: TableStore, workers: int = 4) -> DataFrame:
    """Run the twelve order analyses on the valid rows and on the raw ones, and compare.

    The five tables are created empty under their declared schema and then loaded, parents before
    children, with the rows that pass every rule; rejected rows stay with their rules below
    ``validated``. Each result is stored: ``<analysis>`` over valid rows, ``raw_<analysis>``
    over all. Returns, per analysis, the rows of both results, and how many of the clean result's
    rows the raw result names too (``shared_rows``) or has exactly so (``equal_rows``).
    """
    validated = store.path("validated")
    validation.validate_orders(store.spark, t, validated)
    valid = validation.accepted_tables(store.spark, validated)
    for name in VALIDATION_ORDER:
        store.create(name, getattr(valid, name).schema)
    loaded = t.replace(**{name: store.load(getattr(valid, name), name) for name in VALIDATION_ORDER})

    def one(name: str, tables: OrderTables, prefix: str) -> Callable[[], DataFrame]:
        return lambda: store.save(getattr(orders, name)(tables), prefix + name)

    run_concurrently([one(n, *run) for n in ORDER_ANALYSES for run in ((loaded, ""), (t, "raw_"))], workers)
    counts = [rows for n in ORDER_ANALYSES for rows in _compared(
        n, store.spark.table(store.name(f"raw_{n}")), store.spark.table(store.name(n)))]
    measures = ("raw_rows", "clean_rows", "shared_rows", "equal_rows")
    out = union_all(counts).groupBy("analysis").agg(
        *(F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in measures))
    return shape(out, "analysis string, " + ", ".join(f"{m} bigint" for m in measures))


def _compared(name: str, raw: DataFrame, clean: DataFrame) -> list[DataFrame]:
    """Counts (analysis, measure, n) of two results of one analysis."""
    def also_in_raw(columns: list[str]) -> DataFrame:
        if not columns:  # a single figure: the raw result has one too, or is empty
            return clean.where(raw.agg(F.count(F.lit(1))).scalar() > 0)
        theirs = raw.select(*(F.col(c).alias(f"raw_{c}") for c in columns)).distinct()
        return clean.join(theirs, [F.col(c).eqNullSafe(F.col(f"raw_{c}")) for c in columns], "left_semi")

    found = {"raw_rows": raw, "clean_rows": clean, "equal_rows": also_in_raw(clean.columns),
             "shared_rows": also_in_raw([c for c in clean.columns if c in NAMING])}
    return [rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("analysis"), F.lit(m).alias("measure"), "n")
            for m, rows in found.items()]


def run_concurrently(steps: list[Callable[[], object]], workers: int) -> None:
    """Run independent steps from a few threads of this session; re-raise the first error."""
    with ThreadPoolExecutor(max_workers=max(workers, 1)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def result_rows(store: TableStore, names: tuple[str, ...]) -> DataFrame:
    """(analysis, result_rows) of stored result tables; counts come from Parquet footers."""
    frames = [
        store.spark.table(store.name(n)).agg(F.count(F.lit(1)).alias("result_rows"))
        .select(F.lit(n).alias("analysis"), "result_rows")
        for n in names
    ]
    return shape(union_all(frames), "analysis string, result_rows bigint")
