"""The coffee load round trip and the incremental order-line load against a brute force.

Every table here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from starledger.plans import loads
from starledger.sources.tables import OrderTables, scan
from tests.builders import D, line, orders as order_tables


def test_coffee_load_round_trip(spark, sf001):
    from starledger.sources.tables import CoffeeTables

    t = CoffeeTables.load(spark, sf001)
    out = tempfile.mkdtemp(prefix="coffee-load-")
    loaded = loads.coffee_load(spark, t, out)
    assert {d for d in os.listdir(f"{out}/coffee_facts") if d.startswith("fact_year=")} == {
        f"fact_year={y}" for y in (2011, 2012, 2013, 2014)}
    cols = [c for c in loaded.columns if c != "fact_year"]
    assert loaded.select(*cols).exceptAll(t.coffee_facts).count() == 0
    assert t.coffee_facts.exceptAll(loaded.select(*cols)).count() == 0
    again = loads.coffee_load(spark, t, out)   # a rerun replaces, never appends
    assert again.count() == t.coffee_facts.count()


def _brute_force(rows: list[dict], valid) -> dict:
    """Accepted row per key, going day by day as the load is defined."""
    accepted: dict = {}
    days = sorted({r["loaded_at"].date() for r in rows})
    for d in days:
        batch: dict = {}
        for r in rows:
            if r["loaded_at"].date() == d and valid(r):
                batch.setdefault((r["order_id"], r["customer_id"], r["product_id"]), []).append(r)
        for key, group in batch.items():
            if key in accepted:
                continue
            if all(g == group[0] for g in group):
                accepted[key] = group[0]
    return accepted


def _parents(spark) -> OrderTables:
    return order_tables(
        spark, lines=[],
        headers=[dict(order_id=i, status="Open") for i in range(1, 6)],
        customers=[dict(customer_id=100, customer_name="Ann", region_id=1)],
        products=[dict(product_id=p, product_name="p") for p in (7, 8)],
        managers=[dict(region_id=1, region="East", manager="M")],
    )


def _arrivals():
    def d(k: int, h: int = 12) -> dt.datetime:
        return dt.datetime(2011, 5, k, h)

    return [
        line(1, 100, 7, loaded_at=d(1)),                    # accepted on day 1
        line(1, 100, 7, loaded_at=d(3), sales=99),          # later: already accepted
        line(2, 100, 7, loaded_at=d(1), sales=1),           # conflict on day 1 ...
        line(2, 100, 7, loaded_at=d(1), sales=2),
        line(2, 100, 7, loaded_at=d(2), sales=3),           # ... accepted on day 2
        line(3, 100, 8, loaded_at=d(2)), line(3, 100, 8, loaded_at=d(2)),  # identical copies
        line(4, 100, 8, loaded_at=d(2), priority="Urgent"),  # fails a value check
        line(4, 100, 8, loaded_at=d(4)),                    # accepted on day 4
        line(5, 100, 9, loaded_at=d(4)),                    # product 9 is not a parent
    ]


def _valid(r):
    return r["priority"] != "Urgent" and r["product_id"] in (7, 8)


def _accepted(spark, load) -> dict:
    return {(r.order_id, r.customer_id, r.product_id): r.sales for r in load.accepted().collect()}


def test_incremental_load_matches_day_by_day_processing(spark):
    rows = _arrivals()
    expected = {k: D(v["sales"]).quantize(D("0.01")) for k, v in _brute_force(rows, _valid).items()}
    lines = order_tables(spark, lines=rows).order_lines
    for unit in (None, 1, 2):
        root = tempfile.mkdtemp(prefix="lines-")
        load = loads.IncrementalLineLoad(spark, root, _parents(spark))
        load.run(lines, days_per_unit=unit)
        assert _accepted(spark, load) == expected, unit
        copies = load.quarantine().agg({"copies": "sum"}).first()[0]
        assert load.accepted().count() + copies == len(rows)


class _Stopped(Exception):
    pass


def test_restart_resumes_at_the_first_uncommitted_day(spark, monkeypatch):
    rows = _arrivals()
    lines = order_tables(spark, lines=rows).order_lines
    root = tempfile.mkdtemp(prefix="lines-")
    load = loads.IncrementalLineLoad(spark, root, _parents(spark))
    commit = load._commit

    def stop_on_day_3(unit, day, lines):
        if day == "2011-05-03":
            raise _Stopped
        commit(unit, day, lines)

    monkeypatch.setattr(load, "_commit", stop_on_day_3)
    with pytest.raises(_Stopped):
        load.run(lines)
    resumed = loads.IncrementalLineLoad(spark, root, _parents(spark))
    assert resumed.committed_days() == ["2011-05-01", "2011-05-02"]
    assert resumed.pending_days(lines) == ["2011-05-03", "2011-05-04"]
    resumed.run(lines, days_per_unit=1)
    assert resumed.committed_days() == [f"2011-05-0{d}" for d in (1, 2, 3, 4)]
    expected = {k: D(v["sales"]).quantize(D("0.01")) for k, v in _brute_force(rows, _valid).items()}
    assert _accepted(spark, resumed) == expected
    assert resumed.pending_days(lines) == []


def test_no_line_is_lost_when_it_turns_up_late_or_without_a_time(spark):
    noon = dt.datetime(2011, 5, 1, 12)
    first = [line(1, 100, 7, loaded_at=noon)]
    late = [line(1, 100, 7, loaded_at=noon), line(2, 100, 7, loaded_at=noon), line(3, 100, 7, loaded_at=None)]
    load = loads.IncrementalLineLoad(spark, tempfile.mkdtemp(prefix="lines-"), _parents(spark))
    load.run(order_tables(spark, lines=first).order_lines)
    load.run(order_tables(spark, lines=first + late).order_lines)
    assert sorted(_accepted(spark, load)) == [(1, 100, 7), (2, 100, 7)]
    rejected = {r["order_id"]: (r["rules"], r["copies"]) for r in load.quarantine().collect()}
    assert rejected == {1: (["key_accepted_earlier"], 1), 3: (["no_arrival_time"], 1)}


def test_incremental_load_on_given_lines_accepts_each_key_once(spark, sf001):
    from starledger.plans import validation

    t = OrderTables.load(spark, sf001)
    root = tempfile.mkdtemp(prefix="lines-")
    parents = ("managers", "products", "order_headers", "customers")
    validation.validate_orders(spark, t, f"{root}/parents", parents)
    accepted = validation.accepted_tables(spark, f"{root}/parents", parents)
    load = loads.IncrementalLineLoad(spark, f"{root}/lines", accepted)
    out = load.run(scan(spark, sf001, "order_lines"))
    assert out.groupBy("order_id", "customer_id", "product_id").count().where(
        "count > 1").count() == 0
    copies = load.quarantine().agg({"copies": "sum"}).first()[0]
    assert out.count() + copies == t.order_lines.count()


def test_analyses_on_the_loaded_layout_match_the_raw_tables(spark, sf001):
    from starledger.plans import coffee
    from starledger.sources.tables import CoffeeTables

    t = CoffeeTables.load(spark, sf001)
    out = tempfile.mkdtemp(prefix="coffee-load-")
    loads.coffee_load(spark, t, out)
    loaded = loads.loaded_coffee(spark, out)
    loaded = CoffeeTables(loaded.states, loaded.area_codes, loaded.coffee_products,
                          loaded.coffee_facts.drop("fact_year"))
    for analysis in (coffee.top_profit_decline_areas, coffee.state_avg_area_sales,
                     coffee.top_sales_growth_types):
        a, b = analysis(t), analysis(loaded)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
