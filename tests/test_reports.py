"""Report runs store every result, in dependency order, and reruns give the same tables."""

from __future__ import annotations

import tempfile

from starledger.plans import coffee, orders, reports
from starledger.sources.tables import CoffeeTables, OrderTables, TableStore


def test_coffee_report_run_matches_each_analysis_alone(spark, sf001):
    t = CoffeeTables.load(spark, sf001)
    store = TableStore(spark, "coffee_report_test", tempfile.mkdtemp(prefix="report-"))
    got = {r.analysis: r.result_rows for r in reports.coffee_report_run(t, store).collect()}
    assert list(got) == list(reports.COFFEE_ANALYSES)
    for name in reports.COFFEE_ANALYSES:
        assert got[name] == getattr(coffee, name)(t).count(), name
    assert not store.exists("selection_weak_areas")
    assert store.exists("persistently_weak_areas")
    again = {r.analysis: r.result_rows for r in reports.coffee_report_run(t, store).collect()}
    assert again == got
    left = spark.table(store.name("top_profit_decline_areas"))
    assert left.exceptAll(coffee.top_profit_decline_areas(t)).count() == 0


def test_orders_report_run_matches_each_analysis_alone(spark, sf001):
    t = OrderTables.load(spark, sf001)
    store = TableStore(spark, "orders_report_test", tempfile.mkdtemp(prefix="report-"))
    got = {r.analysis: r.result_rows for r in reports.orders_report_run(t, store).collect()}
    for name in reports.ORDER_ANALYSES:
        assert got[name] == getattr(orders, name)(t).count(), name
