"""Analyses on a few made-up rows, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starledger.plans import area_history, audits, buying, coffee, orders
from tests.builders import D, coffee as coffee_tables, day, line, orders as order_tables


@pytest.fixture(scope="module")
def sales(spark):
    """(area, product, year, sales, profit, marketing cost, budgeted sales, budgeted profit)."""
    return coffee_tables(spark, [
        (10, 1, 2012, 100, 40, 10, 90, 30), (10, 2, 2012, 50, 10, 20, 60, 15), (11, 1, 2012, 200, 20, 40, 150, 15),
        (20, 2, 2012, 80, -10, 8, 100, 5), (30, 1, 2012, 60, 30, 3, 50, 20),
        (10, 1, 2013, 150, 20, 10, 100, 20), (10, 2, 2013, 30, 15, 10, 30, 10), (11, 1, 2013, 100, 5, 20, 100, 5),
        (20, 2, 2013, 120, 12, 12, 100, 10), (30, 2, 2013, 40, -5, 4, 60, 0)])


@pytest.fixture(scope="module")
def shop(spark):
    """Orders 1 and 3 were returned; order 5 names a customer, a product and a header that are not listed."""
    lines = [line(1, 1, 1, sales=100, quantity=2, discount=0.1, ship_cost=5), line(1, 1, 2, sales=50, quantity=1, discount=0, ship_cost=1),
             line(2, 2, 1, sales=30, quantity=1, discount=0, ship_cost=0, order_date=day(2012, 1, 2), ship_date=day(2012, 1, 1), loaded_at=day(2012, 3, 1)),
             line(3, 3, 3, sales=5, quantity=1, discount=0.5, ship_cost=2, ship_mode="Express Air", order_date=day(2011, 7, 3), ship_date=None),
             line(4, 1, 3, sales=8, quantity=2, discount=0, ship_cost=0, order_date=day(2011, 8, 9), ship_date=day(2011, 8, 12)),
             line(5, 9, 9, sales=1000)]
    status = [(1, "Returned"), (2, "Shipped"), (3, "Returned"), (4, None), (4, "Open")]
    product = [("Desk", "Furniture", 40), ("Pen", "Office Supplies", 50), ("Cable", "Technology", 4)]
    return order_tables(
        spark, lines, headers=[dict(order_id=o, status=s) for o, s in status],
        customers=[dict(customer_id=1, customer_name="Ann", region_id=1, segment="Consumer"), dict(customer_id=2, customer_name="Ann", region_id=2),
                   dict(customer_id=3, customer_name="Bo", region_id=1, segment="Corporate")],
        products=[dict(product_id=i, product_name=n, category=c, unit_price=D(p)) for i, (n, c, p) in enumerate(product, 1)],
        managers=[dict(region_id=1, region="East", manager="Okonjo"), dict(region_id=2, region="West", manager="Lin")])


def plain(value):
    return float(value) if isinstance(value, Decimal) else str(value) if hasattr(value, "year") else value


def found(df):
    return sorted((tuple(map(plain, row)) for row in df.collect()), key=str)


COFFEE = {
    "state_avg_area_sales": [("Ohio", 140), ("Iowa", 120), ("Utah", 40)],
    "states_over_budget": [("Ohio", 15, 100)],
    "areas_over_budget": [("Ohio", 11, 20, 5, 250, 50, 25, 20)],
    "top_sales_growth_types": [("Central", "Tea", 20, 1), ("Central", "Coffee", -50, 2), ("West", "Coffee", None, 1), ("West", "Tea", None, 1)],
    "state_scorecard": [("Ohio", 630, 110, 110, 530, 95, 15, 100, 17.46, 17.46), ("Iowa", 200, 2, 20, 200, 15, -13, 0, 1, 10),
                        ("Utah", 100, 25, 7, 110, 20, 5, -10, 25, 7)],
    "market_product_year_comparison": [
        ("Central", "Coffee", "Blend", 300, 250, -50, 60, 25, -35), ("Central", "Tea", "Mint", 130, 150, 20, 0, 27, 27),
        ("West", "Coffee", "Blend", 60, None, None, 30, None, None), ("West", "Tea", "Mint", None, 40, None, None, -5, None)],
    "budget_variance_by_market_year": [
        ("Central", 2012, 430, 400, 60, 65, 7.5, -7.69), ("Central", 2013, 400, 330, 52, 45, 21.21, 15.56),
        ("West", 2012, 60, 50, 30, 20, 20, 50), ("West", 2013, 40, 60, -5, 0, -33.33, None)],
    "area_peer_benchmark": [
        (2012, 10, "Ohio", 150, 175, False), (2012, 11, "Ohio", 200, 175, True), (2012, 20, "Iowa", 80, 80, False), (2012, 30, "Utah", 60, 60, False),
        (2013, 10, "Ohio", 180, 140, True), (2013, 11, "Ohio", 100, 140, False), (2013, 20, "Iowa", 120, 120, False), (2013, 30, "Utah", 40, 40, False)],
    "state_market_share": [
        ("Central", 2012, "Ohio", 350, 430, 81.4, 1), ("Central", 2012, "Iowa", 80, 430, 18.6, 2), ("Central", 2013, "Ohio", 280, 400, 70, 1),
        ("Central", 2013, "Iowa", 120, 400, 30, 2), ("West", 2012, "Utah", 60, 60, 100, 1), ("West", 2013, "Utah", 40, 40, 100, 1)],
    "product_mix_shift": [("Ohio", 85.71, 89.29, 14.29, 10.71, 3.58), ("Iowa", None, None, 100, 100, None), ("Utah", 100, None, None, 100, None)],
    "area_budget_streaks": [(10, "Ohio", 2, 2012, 2013)],
    "areas_above_mean_profit_both_years": [(10, "Ohio", 50, 35)],
}


@pytest.mark.parametrize("name", COFFEE)
def test_coffee_analysis(sales, name):
    rows = found(getattr(coffee, name)(sales))
    assert set(rows) == set(COFFEE[name]) and len(rows) == len(COFFEE[name])


def test_selections_and_what_drills_into_them(sales):
    factor = Decimal("2.2")
    assert found(coffee.areas_above_state_avg(sales, factor=factor)) == [(10, "Ohio", 140.0, 330.0), (30, "Utah", 40.0, 100.0)]
    declines = coffee.top_profit_decline_areas(sales, n=2)
    assert [(r.area_id, r.decline) for r in declines.collect()] == [(30, 35), (10, 15)]       # area 11 ties and has the higher id
    assert found(coffee.declining_products_in_areas(sales, areas=declines)) == [(10, "Ohio", "Blend", 20.0)]
    pairs = coffee.top_sales_growth_types(sales, k=1)
    assert found(coffee.product_growth_in_top_types(sales, pairs=pairs)) == [
        ("Central", "Tea", "Mint", 20.0), ("West", "Coffee", "Blend", None), ("West", "Tea", "Mint", None)]
    assert [tuple(map(plain, r)) for r in coffee.lowest_marketing_states(sales, n=2).collect()] == [("Utah", 7.0), ("Iowa", 10.0)]
    margins = coffee.highest_margin_states(sales, n=2)
    assert [tuple(map(plain, r)) for r in margins.collect()] == [("Utah", 25.0), ("Ohio", 17.46)]
    assert found(coffee.least_marketed_products(sales, states=margins, k=1)) == [("Ohio", "Mint", 30.0), ("Utah", "Blend", 3.0)]
    marketing = coffee.highest_marketing_states(sales, n=2)
    assert [tuple(map(plain, r)) for r in marketing.collect()] == [("Ohio", 17.46, 17.46), ("Iowa", 10.0, 1.0)]
    assert found(coffee.low_margin_areas(sales, states=marketing)) == [("Iowa", 20, 10.0, 1.0), ("Ohio", 11, 20.0, 8.33)]


def test_months_without_facts(sales):
    assert found(area_history.area_month_gaps(sales)) == [(area, "2012-04-01", "2013-02-01", 11) for area in (10, 11, 20, 30)]


ORDERS = {
    "all_category_buyers": [(50.0,)],
    "low_share_categories": [("Ann", "Technology", 8.0, 4.26)],
    "price_gap_by_manager": [("East", "Okonjo", 40.75, 35.0, 16.43), ("West", "Lin", 30.0, 40.0, -25.0)],
    "top_products_in_year": [(1, "Desk", 100.0), (2, "Pen", 50.0), (3, "Cable", 13.0)],
    "worst_selling_products": [(1, "Cable", 13.0), (2, "Pen", 50.0), (3, "Desk", 130.0)],
    "customer_return_profile": [("Ann", 4, 188.0, 2, 150.0, 79.79), ("Bo", 1, 5.0, 1, 5.0, 100.0)],
    "product_price_reconciliation": [(1, 2, 130.0, 117.0, 13.0, 11.11), (2, 1, 50.0, 51.0, -1.0, -1.96), (3, 2, 13.0, 12.0, 1.0, 8.33)],
    "top_products_each_year": [(2011, 1, "Desk", 100.0), (2011, 2, "Pen", 50.0), (2011, 3, "Cable", 13.0), (2012, 1, "Desk", 30.0)],
    "region_segment_sales": [("East", "Okonjo", "Consumer", 3, 158.0), ("East", "Okonjo", "Corporate", 1, 5.0), ("West", "Lin", None, 1, 30.0)],
    "ship_delay_by_mode": [("Express Air", 1, 0, 0, None), ("Regular Air", 5, 5, 1, 1.6)],
    "late_arrivals_by_month": [("2011-05-01", 5, 0, None, 0.0), ("2012-03-01", 1, 1, 30.0, 100.0)],
}


@pytest.mark.parametrize("name", ORDERS)
def test_order_analysis(shop, name):
    assert found(getattr(orders, name)(shop)) == ORDERS[name]


def test_buying_behaviour(shop):
    assert found(buying.customer_cohort_retention(shop)) == [
        ("2011-05-01", 0, 1, 1, 100.0), ("2011-05-01", 3, 1, 1, 100.0), ("2011-05-01", 8, 1, 1, 100.0), ("2011-07-01", 0, 1, 1, 100.0)]
    assert found(buying.products_bought_together(shop)) == [("Desk", "Pen", 1, 2, 1, 2.0)]
    drivers = {row[:2]: row[2:] for row in found(buying.return_drivers(shop))}
    assert drivers["priority", "High"] == (5, 3, 60.0) and drivers["ship_mode", "Regular Air"] == (4, 2, 50.0)
    assert drivers["segment", "Consumer"] == (3, 2, 66.67) and drivers["segment", None] == (1, 0, 0.0)
    assert drivers["region", "East"] == (4, 3, 75.0) and drivers["category", "Furniture"] == (2, 1, 50.0)


def test_key_audits(shop):
    assert found(audits.orphan_references(shop)) == [
        ("order_lines", "customer_id", 9, 1), ("order_lines", "order_id", 5, 1), ("order_lines", "product_id", 9, 1)]
    assert found(audits.dimension_key_violations(shop)) == [("order_headers", 4, 2, 2)]
