"""Open lines, purchases before returns, name variants and product sets on made-up orders."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.operators.timeline import latest_before, running_totals
from starledger.plans import name_variants, order_flow, product_sets
from tests.builders import day, line, orders


def test_open_lines_at_the_end_of_every_day(spark):
    t = orders(spark, [
        line(1, 1, 1, order_date=day(2011, 1, 30, 9), ship_date=day(2011, 2, 2), sales=10),
        line(2, 1, 1, order_date=day(2011, 2, 1, 23), ship_date=None, sales=None),
        line(3, 1, 1, order_date=day(2011, 2, 1), ship_date=day(2011, 2, 1, 5), sales=5),     # shipped at once
        line(4, 1, 1, order_date=day(2011, 2, 1), ship_date=day(2011, 1, 1), sales=5),        # shipped before
        line(5, 1, 1, order_date=None, ship_date=day(2012, 1, 1)),
        line(6, 1, 1, order_date=day(2011, 2, 2), ship_date=day(2011, 2, 3), sales=7, ship_mode=None)])
    found = {(r.ship_mode, r.day.isoformat()): (r.open_lines, r.open_sales) for r in order_flow.open_lines_by_day(t).collect()}
    days = ["2011-01-30", "2011-01-31", "2011-02-01", "2011-02-02", "2011-02-03"]
    assert [found["Regular Air", d] for d in days] == [(1, 10), (1, 10), (2, 10), (1, 0), (1, 0)]
    assert [found[None, d] for d in days] == [(0, 0), (0, 0), (0, 0), (1, 7), (0, 0)]
    assert len(found) == 10
    assert order_flow.open_lines_by_day(orders(spark, [])).count() == 0


def test_running_totals_cross_months_and_keys_without_one_large_window(spark):
    rows = [(k, dt.date(2011, 1, 1) + dt.timedelta(days=i), i % 5 - 1) for k in ("a", None) for i in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "key string, day date, n long")
    totals = running_totals(df, ["key"], "day", ["n"])
    sums, expected = Counter(), {}
    for key, when, n in rows:
        sums[key] += n
        expected[key, when] = sums[key]
    assert {(r.key, r.day): r.n for r in totals.collect()} == expected
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_latest_purchase_before_a_return(spark):
    t = orders(
        spark,
        [line(10, 1, 1, order_date=day(2011, 1, 5)), line(10, 1, 2, order_date=day(2011, 1, 4)),
         line(12, 2, 1, order_date=day(2011, 1, 9)), line(11, 1, 1, order_date=day(2011, 1, 9)),   # one time: order 11 counts
         line(13, 1, 1, order_date=day(2011, 3, 2)), line(14, 3, 1, order_date=day(2011, 3, 2)), line(15, 1, 1, order_date=None)],
        headers=[dict(order_id=i, status="Returned") for i in (10, 11, 11, 13, 14, 15)] + [dict(order_id=12, status="returned")],
        customers=[dict(customer_id=1, customer_name="Ann"), dict(customer_id=1, customer_name="Ann"),
                   dict(customer_id=2, customer_name="Ann"), dict(customer_id=3, customer_name=None)])
    found = {r.order_id: tuple(r)[3:] for r in order_flow.purchase_before_return(t).collect()}
    assert found == {10: (None, None, None, None), 11: (10, day(2011, 1, 4), 5, True), 13: (11, day(2011, 1, 9), 52, True)}


def test_a_hot_key_is_spread_over_its_months(spark):
    hot = spark.range(4800).select(F.lit("hot").alias("key"), F.expr("timestamp_ntz'2009-01-01' + make_interval(0, 0, 0, 0, id * 7)").alias("at"), "id")
    found = latest_before(hot, ["key"], "at", F.struct("id"), "before")
    assert found.where("before.id = id - 1").count() == 4799
    windowed = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Window [max" in line and "_micros" in line]
    assert windowed and all("_block" in line for line in windowed)


def edits(a: str, b: str) -> int:
    """Edit distance where two neighbours may be swapped, by the textbook table."""
    d = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
        d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_name_variants_are_all_found_and_nothing_else(spark):
    """Names with planted misspellings, against a comparison of every name with every other."""
    rng = random.Random(4)
    names = {"".join(rng.choice("abcé ") for _ in range(rng.randint(1, 7))) for _ in range(120)}
    for name in sorted(names)[:40]:
        i = rng.randrange(len(name))
        names |= {name[:i] + name[i + 1:], name[:i] + "ß" + name[i:], name.upper(), f" {name} ", name[:i] + name[i:][1:2] + name[i:][:1] + name[i + 2:]}
    t = orders(spark, [], customers=[dict(customer_id=i, customer_name=n, zip=i % 3 or None) for i, n in enumerate([*sorted(names), None])])
    form = {n: " ".join(n.replace(" ", " ").split()).translate({c: c + 32 for c in range(65, 91)}) for n in names}
    expected = {(a, b): edits(form[a], form[b]) for a in names for b in names
                if a < b and form[a] and form[b] and abs(len(form[a]) - len(form[b])) < 2 and edits(form[a], form[b]) < 2}
    found = name_variants.customer_name_variants(t).collect()
    assert {(r.name_a, r.name_b): r.edits for r in found} == expected and len(found) == len(expected) > 100
    zips = {n: i % 3 or None for i, n in enumerate(sorted(names))}
    assert all(r.shared_zips == (zips[r.name_a] == zips[r.name_b] is not None) for r in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_product_sets_equal_a_search_of_all_sets(spark, seed):
    rng = random.Random(seed)
    baskets = {o: {rng.choice("ABCDEFGH") for _ in range(rng.randint(1, 7))} for o in range(40)}
    t = orders(spark, [line(o, 1, ord(n)) for o, names in baskets.items() for n in names] + [line(1, 1, 999), line(2, 1, 65)],
               products=[dict(product_id=ord(n), product_name=n) for n in "ABCDEFGHA"] + [dict(product_id=999, product_name=None)])
    baskets[2].add("A")                                   # by the line of product 65
    counts, alone = Counter(), Counter()
    for names in baskets.values():
        alone.update(names)
        for size in range(3, 8):
            counts.update(itertools.combinations(sorted(names), size))
    found = {tuple(r.product_names): r for r in product_sets.product_sets_bought_together(t).collect()}
    assert {names: r.orders for names, r in found.items()} == {names: n for names, n in counts.items() if n >= 3}
    for names, r in found.items():
        chance = 1.0
        for n in names:
            chance *= alone[n] / 40
        assert r.set_size == len(names) and abs(r.lift - r.orders / 40 / chance) < 1e-9 * r.lift
    assert product_sets.product_sets_bought_together(orders(spark, [])).count() == 0
