"""Audits, validation and the manager cascade on made-up tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starledger.plans import audits, validation
from tests.builders import D, line, orders as order_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


MANAGERS = [dict(region_id=1, region="East", manager="Okonjo"),
            dict(region_id=5, region="North", manager="Brennan")]
CUSTOMERS = [
    dict(customer_id=100, customer_name="Ann", region_id=1, segment=None),
    dict(customer_id=101, customer_name="Bo", region_id=None, segment="Consumer"),
    dict(customer_id=102, customer_name="Cy", region_id=5, segment="Corporate"),
]


def test_null_values_pass_checks_but_null_keys_fail(spark):
    t = order_tables(
        spark, lines=[line(1, 100, 7), line(None, 100, 7)],
        customers=CUSTOMERS, managers=MANAGERS,
        headers=[dict(order_id=1, status="Open")],
        products=[dict(product_id=7, product_name="p", category="Furniture")],
    )
    assert rows(audits.domain_violations(t)) == [("managers", "region", "North", 1)]
    keys = rows(audits.order_line_key_violations(t))
    assert keys == [(None, 100, 7, 1, 1)]


def test_byte_lengths_and_precision(spark):
    t = order_tables(
        spark,
        lines=[line(1, 100, 7, ship_cost="1000.00"), line(2, 100, 7, ship_cost="999.994")],
        managers=[dict(region_id=1, region="East", manager="éééééé")],
    )
    assert rows(audits.length_violations(t)) == [("managers", "manager", "éééééé", 12, 10, 1)]
    found = rows(audits.precision_violations(t))
    assert found == [("order_lines", "ship_cost", D("1000.000"), 1)]
    conformed = {r.order_id: (r.ship_cost, r.overflow)
                 for r in audits.conform_order_line_numbers(t).collect()}
    assert conformed == {1: (None, True), 2: (D("999.99"), False)}


def test_blocked_cascade_writes_nothing(spark):
    t = order_tables(spark, lines=[line(1, 102, 7)], customers=CUSTOMERS, managers=MANAGERS)
    assert rows(audits.manager_delete_blockers(t)) == [(1, 102, 7, 5, 1)]
    out = tempfile.mkdtemp(prefix="cascade-")
    got = rows(audits.manager_cascade_delete(t, f"{out}/survivors"))
    assert got == [("customers", 3, 3, True), ("managers", 2, 2, True),
                   ("order_lines", 1, 1, True)]
    import os
    assert not os.path.exists(f"{out}/survivors")


def test_unblocked_cascade_removes_managers_and_their_customers(spark):
    t = order_tables(spark, lines=[line(1, 100, 7)], customers=CUSTOMERS, managers=MANAGERS)
    out = tempfile.mkdtemp(prefix="cascade-")
    got = rows(audits.manager_cascade_delete(t, f"{out}/survivors"))
    assert got == [("customers", 3, 2, False), ("managers", 2, 1, False),
                   ("order_lines", 1, 1, False)]
    left = spark.read.parquet(f"{out}/survivors/customers")
    assert sorted(r.customer_id for r in left.collect()) == [100, 101]


def test_validation_splits_every_row_and_rejects_children_of_rejected_parents(spark):
    t = order_tables(
        spark,
        lines=[line(1, 100, 7), line(1, 102, 7), line(1, 100, 8), line(1, 100, 8),
               line(2, 100, 7, priority="")],
        headers=[dict(order_id=1, status="Open"), dict(order_id=2, status="")],
        customers=CUSTOMERS, managers=MANAGERS,
        products=[dict(product_id=7, product_name="p", category="Furniture"),
                  dict(product_id=8, product_name="q", category="Toys")],
    )
    out = tempfile.mkdtemp(prefix="validate-")
    counts = {(r.table_name, r.rule): r.violations
              for r in validation.validate_orders(spark, t, out).collect()}
    assert counts[("managers", "domain_region")] == 1
    assert counts[("customers", "orphan_region_id")] == 1       # region 5 was rejected
    assert counts[("products", "domain_category")] == 1
    assert counts[("order_lines", "orphan_customer_id")] == 1   # customer 102
    assert counts[("order_lines", "orphan_product_id")] == 2    # product 8 was rejected
    assert counts[("order_lines", "key")] == 2                  # (1, 100, 8) twice
    assert counts[("order_lines", "accepted")] == 2             # blank priority becomes NULL
    for name in ("managers", "products", "customers", "order_headers", "order_lines"):
        accepted = validation.accepted_table(spark, out, name).count()
        rejected = validation.rejected_table(spark, out, name).count()
        assert accepted + rejected == getattr(t, name).count()
    header = validation.accepted_table(spark, out, "order_headers").where(F.col("order_id") == 2)
    assert header.first().status is None
    lines = validation.accepted_table(spark, out, "order_lines")
    assert dict(lines.dtypes)["discount"] == "decimal(3,2)"


def test_validation_rerun_replaces_outputs(spark, sf001):
    from starledger.sources.tables import OrderTables

    t = OrderTables.load(spark, sf001)
    out = tempfile.mkdtemp(prefix="validate-")
    first = sorted(tuple(r) for r in validation.validate_orders(spark, t, out).collect())
    second = sorted(tuple(r) for r in validation.validate_orders(spark, t, out).collect())
    assert first == second
    for name in ("managers", "customers", "order_lines"):
        total = (validation.accepted_table(spark, out, name).count()
                 + validation.rejected_table(spark, out, name).count())
        assert total == getattr(t, name).count()
