"""Physical plans: pushdown, pruning, no Cartesian products or Python, bounded top-k."""

from __future__ import annotations

import pytest

from starledger import jobs
from starledger.plans import coffee
from starledger.sources.tables import CoffeeTables


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
       and getattr(jobs, n).__module__ == jobs.__name__]
ANALYSES = [n for n in ALL if n not in {
    "coffee_load", "coffee_report_run", "orders_report_run", "order_lines_incremental_load",
    "orders_load_validate", "manager_cascade_delete", "coffee_facts_enriched",
    "order_lines_enriched"}]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_year_range_is_pushed_to_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = executed_plan(coffee.state_avg_area_sales(CoffeeTables.load(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(fact_date,2013-01-01T00:00)" in plan
    assert "LessThan(fact_date,2014-01-01T00:00)" in plan


def test_scans_read_only_the_columns_they_use(spark, sf001):
    plan = executed_plan(coffee.high_margin_products(CoffeeTables.load(spark, sf001)))
    assert "ReadSchema: struct<product_id:bigint,sales:decimal(18,2),profit:decimal(18,2)>" in plan


def test_global_rank_limits_before_the_single_partition_exchange(spark, sf001):
    plan = executed_plan(jobs.top_customers(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_n_needs_no_global_sort(spark, sf001):
    df = coffee.top_profit_decline_areas(CoffeeTables.load(spark, sf001))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_facts_are_summed_before_the_dimension_join(spark, sf001):
    plan = executed_plan(coffee.top_profit_growth_products(CoffeeTables.load(spark, sf001)))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "coffee_facts.parquet" in line]
    assert scans
    for i in scans:
        # Walking up from each fact scan, a partial sum comes before any join.
        above = [line for line in reversed(lines[:i]) if "Join" in line or "partial_sum" in line]
        assert above and "partial_sum" in above[0], lines[i]


def test_category_reach_estimate_is_within_five_percent(spark, sf001, odd):
    from pyspark.sql import functions as F

    from starledger.plans import orders
    from starledger.sources.tables import OrderTables

    for source in (sf001, odd):
        t = OrderTables.load(spark, source)
        est = {r.category: r.buyers_estimate for r in orders.approx_category_reach(t).collect()}
        exact = (t.order_lines.join(t.customers, "customer_id").join(t.products, "product_id")
                 .groupBy("category").agg(F.count_distinct("customer_name").alias("n")))
        for r in exact.collect():
            assert abs(est[r.category] - r.n) <= 0.05 * r.n, (r.category, est[r.category], r.n)


def test_stream_batch_join_reads_bucketed_customers_without_a_shuffle(spark, sf001):
    import tempfile

    from starledger.sources.tables import TableStore, scan
    from starledger.streaming.order_stream import name_partials

    store = TableStore(spark, "bucketed_customers", tempfile.mkdtemp(prefix="bucketed-"))
    customers = store.save(scan(spark, sf001, "customers").select("customer_id", "customer_name"),
                           "customers", bucket_by=(8, "customer_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(name_partials(scan(spark, sf001, "order_lines"), customers))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "bucketed_customers.customers" in plan
    # Only the per-id partials of the lines are shuffled by customer_id, never the customers.
    assert plan.count("Exchange hashpartitioning(customer_id") == 1, plan
    # The lines are summed per customer_id before their shuffle.
    assert "partial_count(1)" in plan


def test_name_variants_broadcast_nothing_that_grows_with_the_customers(spark, tmp_path):
    from starledger.plans.name_variants import customer_name_variants
    from tests import builders

    t = builders.orders(spark, [], customers=[{"customer_id": i, "customer_name": n} for i, n in enumerate(("Ann Lee", "Ann Lea", "ann lee"))])
    t.customers.write.parquet(f"{tmp_path}/customers")
    found = customer_name_variants(t.replace(customers=spark.read.parquet(f"{tmp_path}/customers")))
    assert found.count() == 3
    assert "Broadcast" not in executed_plan(found)
