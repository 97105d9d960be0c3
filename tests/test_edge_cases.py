"""Hand-computed cases for ties, NULL order, thresholds, namesakes and empty input.

Every table here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

from starledger.operators.selection import largest_first, top_n, top_ranked
from starledger.plans import coffee, orders
from tests.builders import D, coffee as coffee_tables, line, orders as order_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rank_keeps_ties_and_top_n_cuts_them(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 5)], "k string, v int")
    ranked = top_ranked(df, "v", 2).orderBy("k")
    assert rows(ranked) == [("a", 9, 1), ("b", 7, 2), ("c", 7, 2)]
    cut = top_n(df, [largest_first("v")], 2, ["k"])
    assert rows(cut) == [("a", 9), ("b", 7)]


def test_rank_of_a_large_tie_with_nulls(spark):
    data = [(f"n{i}", None) for i in range(500)] + [("x", 3), ("y", 3), ("z", 1)]
    df = spark.createDataFrame(data, "k string, v int").repartition(7)
    ranked = top_ranked(df, "v", 501)
    assert ranked.count() == 502                     # 500 NULLs rank 1, both 3s rank 501
    assert {r.rank for r in ranked.where("v = 3").collect()} == {501}
    low = top_ranked(df, "v", 2, descending=False).orderBy("k")
    assert rows(low) == [("x", 3, 2), ("y", 3, 2), ("z", 1, 1)]


def test_null_growth_ranks_first_and_other_years_are_kept(spark):
    t = coffee_tables(spark, [
        (10, 1, 2012, 100, 10), (10, 1, 2013, 100, 50),   # Blend grows by 40
        (10, 2, 2013, 100, 5),                            # Mint sold only in 2013
        (20, 3, 2011, 100, 1),                            # Sampler sold only in 2011
    ], products=[(1, "Blend", "Coffee", "Beans"), (2, "Mint", "Tea", "Leaves"),
                 (3, "Sampler", None, None)])
    got = {r.product_name: (r.profit_growth, r.rank)
           for r in coffee.top_profit_growth_products(t).collect()}
    assert got == {"Mint": (None, 1), "Sampler": (None, 1), "Blend": (Decimal("40.00"), 3)}


def test_decline_may_be_negative_and_zero_base_is_left_out(spark):
    t = coffee_tables(spark, [
        (10, 1, 2012, 1, 10), (10, 1, 2013, 1, 30),   # rises by 20
        (11, 1, 2012, 1, 10), (11, 1, 2013, 1, 15),   # rises by 5
        (20, 1, 2012, 1, 0), (20, 1, 2013, 1, 40),    # zero base: no candidate
    ])
    got = rows(coffee.top_profit_decline_areas(t))
    assert [(r[0], r[4]) for r in got] == [(11, Decimal("-5.00")), (10, Decimal("-20.00"))]


def test_budget_thresholds_are_strict_unrounded_and_sign_aware(spark):
    t = coffee_tables(spark, [
        # area 10: profit 20.0048% and sales 16% over budget -> passes, shown as 20.00
        (10, 1, 2012, 11600, "12000.48", 0, 10000, 10000),
        # area 11: a negative profit budget (-100, actual 50) is -150% -> fails
        (11, 1, 2012, 200, 50, 0, 100, -100),
        # area 20: exactly 20% -> fails (strict)
        (20, 1, 2012, 200, 120, 0, 100, 100),
    ])
    states = spark.createDataFrame([("Ohio",), ("Iowa",)], "state_name string")
    got = rows(coffee.areas_over_budget(t, states=states))
    assert got == [("Ohio", 10, D(10000), D("2000.48"), D(10000), D(1600), D("20.00"),
                    D("16.00"))]


def test_margin_is_compared_after_rounding(spark):
    t = coffee_tables(spark, [(10, 1, 2012, 1000, "150.04"), (10, 2, 2012, 1000, "150.05")])
    got = rows(coffee.high_margin_products(t))
    assert got == [("Mint", D(1000), D("15.01"))]


def test_line_pivot_drops_areas_missing_a_line(spark):
    t = coffee_tables(spark, [
        (10, 1, 2012, 1, -5), (10, 2, 2012, 1, 1),   # a Beans loss lowers the bar
        (11, 2, 2012, 1, 100),                       # no Beans row: dropped
        (20, 1, 2012, 1, 10), (20, 2, 2012, 1, 15),  # 15 < 20: dropped
    ])
    assert rows(coffee.product_line_dominance(t)) == [(10, D(-5), D(1))]


def test_weak_areas_use_means_over_all_fact_areas(spark):
    # Area 99 is not listed but counts in each year's mean: means 2012 = 40, 2013 = 40.
    t = coffee_tables(spark, [
        (10, 1, 2012, 1, 10), (10, 1, 2013, 1, 10),
        (20, 1, 2012, 1, 30), (20, 1, 2013, 1, 50),
        (99, 1, 2012, 1, 80), (99, 1, 2013, 1, 60),
    ])
    assert rows(coffee.persistently_weak_areas(t)) == [(10, "Ohio")]
    change = rows(coffee.weak_area_sales_change(t))
    assert change == [(10, "Ohio", D(1), D(1), D(0), D("0.00"))]


def test_mean_margin_is_not_rounded_and_judges_marketing_cost(spark):
    # Margins 10, 20 and 20 percent; marketing 3, 2 and 1 percent.
    t = coffee_tables(spark, [(10, 1, 2012, 100, 10, 3), (20, 1, 2012, 100, 20, 2), (30, 1, 2012, 100, 20, 1)])
    mean = coffee.avg_state_margin(t).first()[0]
    assert abs(mean - 50 / 3) < 1e-12
    judged = {r.state_name: (r.avg_margin_pct == mean, r.justified)
              for r in coffee.marketing_cost_justification(t, n=2).collect()}
    assert judged == {"Ohio": (True, False), "Iowa": (True, True)}


def test_growth_of_strong_and_decline_of_weak_areas(spark):
    # Mean profit is 40 in both years: area 30 is above it, areas 10 and 20 below.
    t = coffee_tables(spark, [
        (10, 1, 2012, 100, 10), (10, 1, 2013, 80, 10),
        (20, 1, 2012, 100, 10), (20, 1, 2013, 130, 10),
        (30, 1, 2012, 100, 100), (30, 1, 2013, 150, 100),
    ])
    assert rows(coffee.strong_area_sales_growth(t)) == [(30, "Utah", D(100), D(150), D(50))]
    assert rows(coffee.steepest_weak_area_declines(t)) == [(10, "Ohio", D(100), D(80), D(-20), D(-20))]


def _customers(*pairs):
    return [dict(customer_id=i, customer_name=n, region_id=1, segment="Consumer")
            for i, n in pairs]


def test_namesakes_merge_and_returned_lines_count_lines(spark):
    t = order_tables(
        spark,
        lines=[line(1, 100, 5, sales=10), line(1, 100, 6, sales=20), line(1, 100, 7, sales=30),
               line(2, 101, 5, sales=40)],
        headers=[dict(order_id=1, status="Returned"), dict(order_id=2, status="returned")],
        customers=_customers((100, "Ann Lee"), (101, "Ann Lee")),
        products=[dict(product_id=p, product_name=f"p{p}", category="Furniture",
                       unit_price=D(5), margin=D("0.5")) for p in (5, 6, 7)],
    )
    assert rows(orders.top_customers(t)) == [("Ann Lee", D(100))]
    assert rows(orders.top_returning_customers(t)) == [("Ann Lee", 3)]
    assert rows(orders.top_returning_customers_by_orders(t)) == [("Ann Lee", 1)]
    assert rows(orders.returned_sales(t)) == [(D(60),)]
    assert rows(orders.return_rate(t)) == [(D("0.5000"),)]


def test_expected_price_sums_skip_their_own_nulls(spark):
    t = order_tables(
        spark,
        lines=[line(1, 100, 5, sales=10, discount=None), line(1, 100, 6, sales=20)],
        products=[dict(product_id=5, product_name="a", unit_price=D(3)),
                  dict(product_id=6, product_name="b", unit_price=D(4))],
    )
    # expected of the second line: 4 * 2 * 0.9 + 1 = 8.2; sales 10 + 20 = 30
    assert rows(orders.total_price_gap(t)) == [(D("21.8"),)]


def test_empty_orders_give_one_null_row(spark):
    t = order_tables(spark, lines=[])
    assert rows(orders.return_rate(t)) == [(None,)]
    assert rows(orders.returned_sales(t)) == [(None,)]


def test_digit_pattern_is_ascii_and_keeps_repeats(spark):
    t = order_tables(spark, lines=[], products=[
        dict(product_id=1, product_name="desk"), dict(product_id=2, product_name="lamp 2"),
        dict(product_id=3, product_name="lamp 2"), dict(product_id=4, product_name="vase ٣"),
        dict(product_id=5, product_name=None),
    ])
    assert rows(orders.products_with_digits(t)) == [("lamp 2",), ("lamp 2",)]


def test_null_margin_ranks_first(spark):
    t = order_tables(
        spark,
        lines=[line(1, 100, 5, sales=10), line(1, 100, 6, sales=1000)],
        products=[dict(product_id=5, product_name="a", margin=None),
                  dict(product_id=6, product_name="b", margin=D("0.1"))],
    )
    assert sorted(rows(orders.top_margin_products(t))) == [(1, "a", None), (2, "b", D(100))]


def test_pivot_years_keeps_groups_of_other_years_with_null_cells(spark):
    from starledger.operators.periods import pivot_years

    df = spark.createDataFrame([("a", 2012, 1), ("a", 2013, 2), ("a", 2013, 3), ("b", 2011, 9)],
                               "k string, y int, m int")
    got = rows(pivot_years(df, ["k"], "y", ["m"], {"y0": 2012, "y1": 2013}).orderBy("k"))
    assert got == [("a", 1, 5), ("b", None, None)]


def test_recency_segments_merge_namesakes_and_handle_missing_dates(spark):
    import datetime as dt

    from tests.builders import day

    t = order_tables(
        spark,
        customers=[dict(customer_id=1, customer_name="Ann"), dict(customer_id=2, customer_name="Ann"),
                   dict(customer_id=3, customer_name="Bob"), dict(customer_id=4, customer_name="Cy"),
                   dict(customer_id=5, customer_name=None)],
        lines=[
            # Ann's two ids share order 10, which counts once for the name.
            line(10, 1, 7, order_date=day(2012, 1, 1), sales=5),
            line(10, 2, 8, order_date=day(2012, 12, 1), sales=None),
            line(11, 1, 7, order_date=day(2010, 6, 1), sales=1),
            line(12, 3, 7, order_date=day(2011, 6, 1), sales=2),
            line(13, 4, 7, order_date=None, sales=None),
            line(None, 5, 7, order_date=day(2012, 12, 31, 23), sales=3),
            line(14, 99, 7, order_date=day(2013, 1, 30), sales=9),   # no such customer
        ],
    )
    got = {r.customer_name: tuple(r)[1:] for r in orders.customer_recency_segments(t).collect()}
    assert got == {
        "Ann": (dt.date(2010, 6, 1), dt.date(2012, 12, 1), 2, D(6), 60, "active"),
        "Bob": (dt.date(2011, 6, 1), dt.date(2011, 6, 1), 1, D(2), 609, "lapsed"),
        "Cy": (None, None, 1, None, None, "unknown"),
        None: (dt.date(2012, 12, 31), dt.date(2012, 12, 31), 0, D(3), 30, "active"),
    }


def test_an_area_listed_twice_counts_twice_in_one_row(spark):
    t = coffee_tables(spark, [(10, 1, 2012, 4, 3), (10, 1, 2013, 6, 5)], areas=[(10, 1), (10, 1)])
    (growth,) = coffee.area_sales_growth(t).collect()
    assert (growth.sales_y0, growth.sales_y1, growth.change_pct) == (D("8.00"), D("12.00"), D("50.00"))
    assert [r.sales_y1 for r in coffee.area_year_comparison(t).collect()] == [D("12.00")]
    assert [r.beans_profit for r in coffee.area_line_profit_pivot(t).orderBy("fact_year").collect()] == [
        D("6.00"), D("10.00")]
