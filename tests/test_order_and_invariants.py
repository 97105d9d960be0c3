"""Output order of sorted analyses, and invariants that must hold on any input."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators.selection import top_n, top_ranked
from starledger.plans import coffee, orders
from starledger.sources.tables import CoffeeTables, OrderTables

BIG = Decimal("1e40")


def _asc(v):        # NULL sorts after every value
    return (v is None, v if v is not None else 0)


def _desc(v):       # NULL sorts before every value
    return (v is not None, -(v if v is not None else 0))


SORTS = {
    "areas_above_state_avg": lambda r: (r.state_name,),
    "high_margin_products": lambda r: (_desc(r.total_sales),),
    "declining_products_in_areas": lambda r: (r.area_id, _desc(r.decline)),
    "areas_over_budget": lambda r: (r.state_name,),
    "product_growth_in_top_types": lambda r: (r.market, r.product_type, _desc(r.sales_growth)),
    "least_marketed_products": lambda r: (r.state_name, _asc(r.marketing_cost)),
    "low_margin_areas": lambda r: (r.state_name, _desc(r.marketing_pct)),
    "weak_area_sales_change": lambda r: (_asc(r.change_pct),),
    "area_sales_growth": lambda r: (_desc(r.change_pct),),
    "low_share_categories": lambda r: (r.customer_name,),
    "price_gap_by_manager": lambda r: (_asc(r.diff_pct),),
    "top_profit_decline_areas": lambda r: (_desc(r.decline), r.area_id),
    "states_over_budget": lambda r: (_desc(r.profit_diff), r.state_name),
    "lowest_marketing_states": lambda r: (_asc(r.marketing_pct), r.state_name),
    "highest_margin_states": lambda r: (_desc(r.margin_pct), r.state_name),
    "highest_marketing_states": lambda r: (_desc(r.marketing_pct), r.state_name),
}


@pytest.mark.parametrize("name", sorted(SORTS))
def test_sorted_output(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    keys = [SORTS[name](r) for r in got]
    assert keys == sorted(keys), name


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = CoffeeTables.load(spark, sf001)
    shuffled = CoffeeTables(t.states, t.area_codes.repartition(5), t.coffee_products,
                            t.coffee_facts.repartition(13, "product_id"))
    for analysis in (coffee.top_profit_growth_products, coffee.areas_over_budget,
                     coffee.persistently_weak_areas, coffee.least_marketed_products):
        a, b = analysis(t), analysis(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, analysis.__name__


def test_category_sales_add_up_to_the_name_sales(spark, sf001):
    t = OrderTables.load(spark, sf001)
    listed = t.order_lines.join(t.products.select("product_id").distinct(), "product_id",
                                "left_semi")
    t_listed = t.replace(order_lines=listed, products=t.products.dropDuplicates(["product_id"]))
    mix = orders.customer_category_mix(t_listed)
    totals = mix.groupBy("customer_name").agg(F.sum("category_sales").alias("s"))
    names = orders.name_sales(t_listed)
    diff = totals.join(names, "customer_name").where(
        ~F.col("s").eqNullSafe(F.col("name_sales")))
    assert diff.count() == 0


def test_top_n_returns_at_most_n_rows(spark, sf001):
    t = CoffeeTables.load(spark, sf001)
    for n in (0, 1, 3, 100):
        assert coffee.lowest_marketing_states(t, n=n).count() <= n


values = st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40)


@settings(max_examples=25, deadline=None)
@given(vals=values, k=st.integers(1, 6), descending=st.booleans())
def test_top_ranked_matches_a_brute_force(spark, vals, k, descending):
    rows = [(i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id int, v int")

    def larger(a, b):  # does a rank before b? NULL counts as the largest value
        if a is None or b is None:
            return (a is None and b is not None) if descending else (b is None and a is not None)
        return a > b if descending else a < b

    expected = set()
    for i, v in rows:
        rank = 1 + sum(1 for _, w in rows if larger(w, v))
        if rank <= k:
            expected.add((i, v, rank))
    got = {tuple(r) for r in top_ranked(df, "v", k, descending=descending).collect()}
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(vals=values, n=st.integers(0, 6))
def test_top_n_matches_a_brute_force(spark, vals, n):
    rows = [(i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id int, v int")
    expected = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))[:n]
    got = [tuple(r) for r in top_n(df, [F.col("v").desc_nulls_first()], n, ["id"]).collect()]
    assert got == expected
