"""Subtotals, trailing years, buyers and delays by period, profiles and growth on made-up rows."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from starledger import jobs
from starledger.plans import area_history, profiles
from starledger.sources.tables import OrderTables
from tests.builders import D, coffee, day, line, orders


def test_buyers_of_every_period_are_within_two_percent(spark, sf001):
    t = OrderTables.load(spark, sf001)
    names = defaultdict(set)
    for r in t.order_lines.join(t.customers, "customer_id").where("order_date is not null and customer_name is not null").select(
            "customer_name", "order_date").distinct().collect():
        names[r.order_date.date().replace(day=1)].add(r.customer_name)
    found = {(r.from_month, r.to_month): r.buyers_estimate for r in jobs.buyers_by_period(spark, sf001).collect()}
    months = sorted(names)
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= names[last]
            assert abs(found[first, last] - len(seen)) <= 0.02 * len(seen), (first, last)


def test_delay_quantiles_are_within_half_a_percent_of_the_rank(spark, sf001):
    lines = OrderTables.load(spark, sf001).order_lines.where("order_date is not null and ship_date is not null")
    delays = defaultdict(list)
    for r in lines.select("ship_mode", "order_date", "ship_date").collect():
        hours = (r.ship_date - r.order_date) / dt.timedelta(hours=1)
        for month in (r.order_date.date().replace(day=1), None):
            delays[r.ship_mode, month].append(hours)
    found = {(r.ship_mode, r.order_month): r for r in jobs.ship_delay_quantiles(spark, sf001).collect()}
    assert set(found) == set(delays)
    for key, r in found.items():
        own = sorted(delays[key])
        assert r.lines == len(own) and r.p50_hours <= r.p90_hours <= r.p99_hours
        for percent, value in ((50, r.p50_hours), (90, r.p90_hours), (99, r.p99_hours)):
            assert bisect_left(own, value - 1e-9) <= (percent + 0.5) / 100 * len(own), (key, percent)
            assert bisect_right(own, value + 1e-9) >= (percent - 0.5) / 100 * len(own), (key, percent)


def test_growth_over_comparable_months(spark):
    t = coffee(spark, [(10, 1, 2012, 100), (10, 2, 2013, 150), (11, 1, 2012, 50), (11, 1, 2014, 9), (30, 1, 2013, None), (99, 1, 2012, 1)])
    found = {r.state_name: tuple(r)[1:] for r in area_history.like_for_like_growth(t).collect()}
    assert found == {"Ohio": (D("150.00"), D("150.00"), D("0.00"), 1, D("100.00"), D("150.00"), D("50.00")),
                     "Utah": (None, None, None, 0, None, None, None)}


def test_profile_of_every_kind_of_column(spark):
    df = spark.createDataFrame(
        [(9, "  ", D("2.50"), day(2012, 3, 1)), (10, "b", D("10.00"), dt.datetime(2012, 3, 1, 0, 0, 0, 500000)), (10, None, None, None), (None, "", None, None)],
        "n long, s string, d decimal(9,2), t timestamp_ntz")
    found = {r.column_name: tuple(r)[2:] for r in profiles.profile(df, "made_up").collect()}
    assert found == {
        "n": (4, 1, None, 2, 2, "9", "10"), "s": (4, 1, 2, 3, 1, "", "b"), "d": (4, 2, None, 2, 1, "2.50", "10.00"),
        "t": (4, 2, None, 2, 1, "2012-03-01 00:00:00", "2012-03-01 00:00:00.5")}
    empty = profiles.profile(df.limit(0), "made_up").where("column_name = 's'").first()
    assert tuple(empty)[2:] == (0, 0, 0, 0, 0, None, None)
