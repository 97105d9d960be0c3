"""One ``(spark, source_dir) -> DataFrame`` job per named query.

``source_dir`` holds the raw tables as ``<name>.parquet``. Each job reads them under the
declared schema and runs one analysis, load, audit or report; jobs that store tables
write them below the folder named by ``spark.checkpoint.dir`` (see ``session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.selection import smallest_first
from starledger.plans import (
    area_history, audits, buying, coffee, loads, name_variants, order_flow, orders, periods, product_months, product_sets,
    profiles, repair, reports, validation)
from starledger.session import job_dir, source_dir_key, version_dir
from starledger.sources.schemas import SCHEMAS
from starledger.sources.tables import CoffeeTables, OrderTables, TableStore, scan, stored


def _coffee(spark: SparkSession, source_dir: str) -> CoffeeTables:
    return CoffeeTables.load(spark, source_dir)


def _orders(spark: SparkSession, source_dir: str) -> OrderTables:
    return OrderTables.load(spark, source_dir)


# --- coffee analyses ------------------------------------------------------------------


def _store(spark: SparkSession, source_dir: str, query: str) -> TableStore:
    """Where ``query`` keeps the tables it makes of one source."""
    return TableStore(spark, f"{query}_{source_dir_key(source_dir)}", f"{job_dir(spark, query)}/{source_dir_key(source_dir)}")


def _selected(spark: SparkSession, source_dir: str, selection: str, query: str | None = None) -> DataFrame:
    """A selection of the coffee analyses, stored as a table and read back."""
    chosen = getattr(coffee, selection)(_coffee(spark, source_dir))
    return _store(spark, source_dir, query or selection).save(chosen, selection)


def state_avg_area_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.state_avg_area_sales(_coffee(spark, source_dir))


def areas_above_state_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.areas_above_state_avg(_coffee(spark, source_dir))


def high_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.high_margin_products(_coffee(spark, source_dir))


def product_line_dominance(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.product_line_dominance(_coffee(spark, source_dir))


def top_profit_decline_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "top_profit_decline_areas")


def declining_products_in_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = _selected(spark, source_dir, "top_profit_decline_areas", "declining_products_in_areas")
    return coffee.declining_products_in_areas(_coffee(spark, source_dir), areas=selected)


def states_over_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "states_over_budget")


def areas_over_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = _selected(spark, source_dir, "states_over_budget", "areas_over_budget")
    return coffee.areas_over_budget(_coffee(spark, source_dir), states=selected)


def top_profit_growth_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.top_profit_growth_products(_coffee(spark, source_dir))


def top_sales_growth_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "top_sales_growth_types")


def product_growth_in_top_types(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = _selected(spark, source_dir, "top_sales_growth_types", "product_growth_in_top_types")
    return coffee.product_growth_in_top_types(_coffee(spark, source_dir), pairs=selected)


def lowest_marketing_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.lowest_marketing_states(_coffee(spark, source_dir))


def highest_margin_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "highest_margin_states")


def least_marketed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = _selected(spark, source_dir, "highest_margin_states", "least_marketed_products")
    return coffee.least_marketed_products(_coffee(spark, source_dir), states=selected)


def highest_marketing_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "highest_marketing_states")


def avg_state_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.avg_state_margin(_coffee(spark, source_dir))


def low_margin_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = _selected(spark, source_dir, "highest_marketing_states", "low_margin_areas")
    return coffee.low_margin_areas(_coffee(spark, source_dir), states=selected)


def persistently_weak_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return _selected(spark, source_dir, "persistently_weak_areas")


def weak_area_sales_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selected areas are stored for the analysis and dropped once its result is."""
    t, store = _coffee(spark, source_dir), _store(spark, source_dir, "weak_area_sales_change")
    areas = store.save(coffee.persistently_weak_areas(t), "persistently_weak_areas")
    result = store.save(coffee.weak_area_sales_change(t, areas=areas), "weak_area_sales_change")
    store.drop("persistently_weak_areas")
    return result.orderBy(smallest_first("change_pct"))


def steepest_weak_area_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.steepest_weak_area_declines(_coffee(spark, source_dir))


def strong_area_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.strong_area_sales_growth(_coffee(spark, source_dir))


def marketing_cost_justification(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.marketing_cost_justification(_coffee(spark, source_dir))


def area_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.area_sales_growth(_coffee(spark, source_dir))


def state_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.state_scorecard(_coffee(spark, source_dir))


def area_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.area_year_comparison(_coffee(spark, source_dir))


def market_product_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.market_product_year_comparison(_coffee(spark, source_dir))


def budget_variance_by_market_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.budget_variance_by_market_year(_coffee(spark, source_dir))


def area_peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.area_peer_benchmark(_coffee(spark, source_dir))


def areas_above_mean_profit_both_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.areas_above_mean_profit_both_years(_coffee(spark, source_dir))


def area_line_profit_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.area_line_profit_pivot(_coffee(spark, source_dir))


# --- order analyses -------------------------------------------------------------------


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.return_rate(_orders(spark, source_dir))


def returned_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.returned_sales(_orders(spark, source_dir))


def top_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_returning_customers(_orders(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_customers(_orders(spark, source_dir))


def all_category_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.all_category_buyers(_orders(spark, source_dir))


def low_share_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.low_share_categories(_orders(spark, source_dir))


def total_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.total_price_gap(_orders(spark, source_dir))


def price_gap_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.price_gap_by_manager(_orders(spark, source_dir))


def products_with_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.products_with_digits(_orders(spark, source_dir))


def top_products_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_products_in_year(_orders(spark, source_dir))


def top_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_margin_products(_orders(spark, source_dir))


def worst_selling_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.worst_selling_products(_orders(spark, source_dir))


def customer_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.customer_category_mix(_orders(spark, source_dir))


def customer_return_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.customer_return_profile(_orders(spark, source_dir))


def product_price_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.product_price_reconciliation(_orders(spark, source_dir))


def top_products_each_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_products_each_year(_orders(spark, source_dir))


def region_segment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.region_segment_sales(_orders(spark, source_dir))


def top_returning_customers_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.top_returning_customers_by_orders(_orders(spark, source_dir))


def approx_category_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.approx_category_reach(_orders(spark, source_dir))


# --- audits, loads and deletes --------------------------------------------------------


def order_line_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_line_key_violations(_orders(spark, source_dir))


def dimension_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dimension_key_violations(_orders(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_references(_orders(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.domain_violations(_orders(spark, source_dir))


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.length_violations(_orders(spark, source_dir))


def precision_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.precision_violations(_orders(spark, source_dir))


def conform_order_line_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conform_order_line_numbers(_orders(spark, source_dir))


def manager_delete_blockers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.manager_delete_blockers(_orders(spark, source_dir))


def manager_cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    out = version_dir(spark, "manager_cascade_delete", source_dir)
    return audits.manager_cascade_delete(_orders(spark, source_dir), out)


def orders_load_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    out = version_dir(spark, "orders_load_validate", source_dir)
    return validation.validate_orders(spark, _orders(spark, source_dir), out)


def coffee_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.coffee_load(spark, _coffee(spark, source_dir), version_dir(spark, "coffee_load", source_dir))


def coffee_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "coffee_report_run")
    return reports.coffee_report_run(_coffee(spark, source_dir), store)


def orders_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "orders_report_run")
    return reports.orders_report_run(_orders(spark, source_dir), store)


def order_lines_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what has arrived since the last call for this source; all accepted lines so far."""
    t = _orders(spark, source_dir)
    run = f"{job_dir(spark, 'order_lines_incremental_load')}/{source_dir_key(source_dir)}"
    parents = ("managers", "products", "order_headers", "customers")
    validation.validate_orders(spark, t, f"{run}/parents", parents)
    accepted = validation.accepted_tables(spark, f"{run}/parents", parents)
    return loads.IncrementalLineLoad(spark, f"{run}/lines", accepted).run(t.order_lines)


def coffee_facts_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as one wide table partitioned by ``fact_year``, then read back."""
    store = _store(spark, source_dir, "coffee_facts_enriched")
    wide = coffee.coffee_facts_enriched(_coffee(spark, source_dir))
    return store.save(wide, "coffee_facts_enriched", partition_by=("fact_year",)).select(
        *wide.columns)


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as one wide table partitioned by ``order_year``, then read back."""
    store = _store(spark, source_dir, "order_lines_enriched")
    wide = orders.order_lines_enriched(_orders(spark, source_dir))
    return store.save(wide, "order_lines_enriched", partition_by=("order_year",)).select(
        *wide.columns)


def state_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.state_market_share(_coffee(spark, source_dir))


def ship_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.ship_delay_by_mode(_orders(spark, source_dir))


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.late_arrivals_by_month(_orders(spark, source_dir))


def customer_recency_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.customer_recency_segments(_orders(spark, source_dir))


def product_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.product_mix_shift(_coffee(spark, source_dir))


def area_budget_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return coffee.area_budget_streaks(_coffee(spark, source_dir))


def area_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return area_history.area_month_gaps(_coffee(spark, source_dir))


def area_budget_proposal(spark: SparkSession, source_dir: str) -> DataFrame:
    return area_history.area_budget_proposal(_coffee(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.customer_cohort_retention(_orders(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.products_bought_together(_orders(spark, source_dir))


def return_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return buying.return_drivers(_orders(spark, source_dir))


def order_values_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair.repair_order_values(spark, _orders(spark, source_dir), version_dir(spark, "order_values_repair", source_dir))


def coffee_load_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.validate_coffee(spark, _coffee(spark, source_dir), version_dir(spark, "coffee_load_validate", source_dir))


def monthly_product_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the summary kept for this source up to date, and return it."""
    kept = product_months.ProductMonths(spark, f"{job_dir(spark, 'monthly_product_sales_refresh')}/{source_dir_key(source_dir)}")
    return kept.refresh(_orders(spark, source_dir).order_lines)


def orders_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "orders_warehouse_run")
    return reports.orders_warehouse_run(_orders(spark, source_dir), store)


def open_lines_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_flow.open_lines_by_day(_orders(spark, source_dir))


def purchase_before_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_flow.purchase_before_return(_orders(spark, source_dir))


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_variants.customer_name_variants(_orders(spark, source_dir))


def product_sets_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sets.product_sets_bought_together(_orders(spark, source_dir))


def region_sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.region_sales_subtotals(_orders(spark, source_dir))


def trailing_year_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return periods.trailing_year_product_sales(_orders(spark, source_dir))


def buyers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sketches are stored; every period is answered from them."""
    return periods.buyers_by_period(stored(periods.daily_buyers(_orders(spark, source_dir)), "daily-buyers"))


def ship_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sketches are stored; figures over all months come from them."""
    return periods.ship_delay_quantiles(stored(periods.monthly_delays(_orders(spark, source_dir)), "monthly-delays"))


def like_for_like_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return area_history.like_for_like_growth(_coffee(spark, source_dir))


def table_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.table_profiles({name: scan(spark, source_dir, name) for name in SCHEMAS})


def orders_repaired_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return repair.repaired_load(spark, _orders(spark, source_dir), version_dir(spark, "orders_repaired_load", source_dir))
