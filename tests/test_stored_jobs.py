"""Jobs that keep, repair or judge stored tables, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starledger import jobs
from starledger.plans import area_history, loads, product_months, repair, reports
from starledger.plans.customer_history import CustomerHistory
from starledger.session import scratch_dir
from tests.builders import coffee, day, line, orders


def summary_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monthly_summary_is_right_after_every_batch(spark):
    def lines(*rows):
        return orders(spark, [line(1, 1, p, sales=s, order_date=o, loaded_at=at) for p, s, o, at in rows]).order_lines

    first = [(1, 5, day(2011, 5, 2), day(2011, 5, 2, 9)), (1, 7, None, day(2011, 5, 2)), (2, None, day(2011, 5, 2), day(2011, 5, 3))]
    late = [(1, 3, day(2011, 5, 9), day(2011, 6, 1)), (2, 4, day(2011, 6, 1), day(2011, 6, 2))]
    for_a_counted_day = [(1, 5, day(2011, 5, 2), day(2011, 5, 2, 9)), (3, 1, day(2011, 5, 2), day(2011, 5, 3))]
    kept = product_months.ProductMonths(spark, scratch_dir(spark, "test-months"))
    seen = []
    for batch in (first, late, [], for_a_counted_day):
        seen += batch
        whole = product_months.added_up(product_months.day_totals(lines(*seen)).drop("day"))
        assert summary_rows(kept.refresh(lines(*seen))) == summary_rows(whole)
    assert kept.refreshes() == 3
    may = {r.product_id: r for r in kept.summary().where("order_month = '2011-05-01'").collect()}
    assert (may[1].sales, may[1].closing_sales, may[2].sales) == (Decimal("13.00"), Decimal("10.00"), None)
    up_to_may = product_months.added_up(product_months.day_totals(lines(*first, *for_a_counted_day)).drop("day"))
    assert summary_rows(kept.summary_after(dt.date(2011, 5, 31))) == summary_rows(up_to_may)


def test_repair_logs_every_change_and_is_done_once(spark):
    t = orders(spark, [line(1, 1, 1, priority=" critical", ship_mode="Freight"), line(2, 1, 1, priority=" ")],
               headers=[dict(order_id=1, status="returned "), dict(order_id=2, status="Open ")],
               customers=[dict(customer_id=1, customer_name="Ann  Lee ", segment="consumer", city=" x ")],
               products=[dict(product_id=1, product_name="", category="Furniture")])
    out = scratch_dir(spark, "test-repair")
    log = {tuple(r) for r in repair.repair_order_values(spark, t, out).collect()}
    assert log == {("order_lines", "priority", " critical", "Critical", 1), ("order_lines", "priority", " ", None, 1),
                   ("order_headers", "status", "returned ", "Returned", 1), ("customers", "segment", "consumer", "Consumer", 1),
                   ("customers", "customer_name", "Ann  Lee ", "Ann Lee", 1), ("products", "product_name", "", None, 1)}
    again = t.replace(**{n: spark.read.parquet(f"{out}/{n}") for n in t.__dataclass_fields__})
    assert again.customers.first()["city"] == " x " and again.order_lines.count() == 2
    assert repair.repair_order_values(spark, again, scratch_dir(spark, "test-repair")).count() == 0


def test_coffee_validation_keeps_every_row_with_its_rules(spark):
    t = coffee(spark, [(10, 1, 2012, 5, 1), (10, 9, 2012, 6), (12, 9, 2012, 7, 2)], areas=[(10, 1), (12, None)])
    out = scratch_dir(spark, "test-coffee")
    for _ in range(2):
        report = {(r[0], r[1]): tuple(r)[2:] for r in loads.validate_coffee(spark, t, out).collect()}
    assert report == {
        ("area_codes", "accepted"): (1, None, None), ("area_codes", "no_state"): (1, None, None),
        ("coffee_facts", "accepted"): (1, Decimal("5.00"), Decimal("1.00")),
        ("coffee_facts", "no_area"): (1, Decimal("7.00"), Decimal("2.00")),
        ("coffee_facts", "no_product"): (2, Decimal("13.00"), Decimal("2.00"))}
    assert spark.read.parquet(f"{out}/coffee_facts").count() == 3


def test_budget_follows_level_and_season(spark):
    t = coffee(spark, [(10, 1, 2012, 100, -10), (10, 1, 2013, 200, -30)], areas=[(10, 1), (11, 1)])
    rows = {(r.area_id, r.budget_month.month): r for r in area_history.area_budget_proposal(t).collect()}
    assert len(rows) == 24 and rows[10, 3].budget_month == dt.date(2014, 3, 1)
    assert (rows[10, 3].budget_sales, rows[10, 7].budget_profit) == (Decimal("150.00"), Decimal("-20.00"))
    assert rows[11, 1].budget_sales is None and rows[11, 1].history_months == 0


def test_warehouse_run_compares_clean_with_raw_results(spark, odd):
    found = {r.analysis: r for r in jobs.orders_warehouse_run(spark, odd).collect()}
    assert set(found) == set(reports.ORDER_ANALYSES)
    assert all(r.equal_rows <= r.shared_rows <= r.clean_rows for r in found.values())
    store = jobs._store(spark, odd, "orders_warehouse_run")
    raw, clean = (set(map(tuple, spark.table(store.name(p + "low_share_categories")).collect())) for p in ("raw_", ""))
    row = found["low_share_categories"]
    assert (row.raw_rows, row.clean_rows, row.equal_rows) == (len(raw), len(clean), len(raw & clean))
    assert row.shared_rows == len({r[:2] for r in raw} & {r[:2] for r in clean})
    assert found["return_rate"].shared_rows == 1


def test_earlier_results_stay_readable(spark, sf001, odd):
    """A job that stores its result is run on two tables, and twice on one; all results are read afterwards."""
    for name in ("top_profit_decline_areas", "areas_over_budget", "weak_area_sales_change", "coffee_load", "order_values_repair"):
        results = [getattr(jobs, name)(spark, source) for source in (sf001, odd, sf001)]
        first, other, again = (summary_rows(df.select(*df.columns)) for df in results)
        assert first == again and first != other, name


def customers(spark, *rows):
    """Made-up customers as (id, name, segment)."""
    return orders(spark, [], customers=[dict(customer_id=i, customer_name=n, segment=s) for i, n, s in rows]).customers


def test_customer_history_keeps_each_version_once(spark):
    root = scratch_dir(spark, "test-history")
    history = CustomerHistory(spark, root)
    days = [dt.date(2012, m, 1) for m in range(1, 5)]
    loads_by_day = [[(1, "Ann", None), (2, "Bo", "Consumer"), (2, "Bo", "Consumer")], [(1, "Ann", None), (3, "Cy", "")],
                    [(1, "Anne", None), (2, "Bo", "Consumer"), (None, "nobody", None)], [(1, "Anne", None), (2, "Bo", None)]]
    expected = {
        0: {(1, "Ann", None, 0, None), (2, "Bo", "Consumer", 0, None)},
        1: {(1, "Ann", None, 0, None), (2, "Bo", "Consumer", 0, 1), (3, "Cy", "", 1, None)},
        2: {(1, "Ann", None, 0, 2), (1, "Anne", None, 2, None), (2, "Bo", "Consumer", 0, 1), (3, "Cy", "", 1, 2), (2, "Bo", "Consumer", 2, None)},
        3: {(1, "Ann", None, 0, 2), (1, "Anne", None, 2, None), (2, "Bo", "Consumer", 0, 1), (3, "Cy", "", 1, 2),
            (2, "Bo", "Consumer", 2, 3), (2, "Bo", None, 3, None)}}

    def found(df):
        rows = df.select("customer_id", "customer_name", "segment", "valid_from", "valid_to").collect()
        assert len(rows) == len(set(rows))
        return {(*r[:3], days.index(r[3]), r[4] and days.index(r[4])) for r in rows}

    for n, (day_, rows) in enumerate(zip(days, loads_by_day)):
        spark.range(3).write.parquet(f"{root}/{day_}/_temporary")  # what a stopped load may leave
        assert found(history.versions()) == (expected[n - 1] if n else set())
        assert found(history.apply(customers(spark, *rows), day_)) == expected[n]
        assert found(history.apply(customers(spark, *loads_by_day[0]), days[0])) == expected[n]
    with pytest.raises(ValueError):
        history.apply(customers(spark), dt.date(2012, 2, 7))


def test_repair_lets_more_rows_pass(spark, odd):
    found = {(r.table_name, r.rule): (r.violations_raw, r.violations_repaired) for r in jobs.orders_repaired_load(spark, odd).collect()}
    raw = {(r.table_name, r.rule): r.violations for r in jobs.orders_load_validate(spark, odd).collect()}
    assert {k: v[0] for k, v in found.items() if v[0]} == {k: n for k, n in raw.items() if n}
    for (_, rule), (before, after) in found.items():
        assert after >= before if rule == "accepted" else after <= before
        assert after == before or rule not in ("key",) and not rule.startswith("precision")
    assert any(after < before for before, after in found.values())
