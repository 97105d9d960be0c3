"""Small typed tables built inside the tests (made-up rows, not real data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.schemas import SCHEMAS
from starledger.sources.tables import CoffeeTables, OrderTables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def day(y: int, m: int = 1, d: int = 1, h: int = 0) -> dt.datetime:
    return dt.datetime(y, m, d, h)


def coffee(spark, facts, areas=None, states=None, products=None) -> CoffeeTables:
    """Coffee tables: facts as (area, product, year, sales, profit, mc, bsales, bprofit)."""
    states = states or [(1, "Ohio", "Central"), (2, "Iowa", "Central"), (3, "Utah", "West")]
    areas = areas or [(10, 1), (11, 1), (20, 2), (30, 3)]
    products = products or [(1, "Blend", "Coffee", "Beans"), (2, "Mint", "Tea", "Leaves")]
    fact_rows = []
    for f in facts:
        a, p, y, s, pr, mc, bs, bp = (list(f) + [None] * 8)[:8]
        fact_rows.append(dict(area_id=a, product_id=p, fact_date=day(y, 3), sales=D(s),
                              profit=D(pr), marketing_cost=D(mc), budget_sales=D(bs),
                              budget_profit=D(bp)))
    return CoffeeTables(
        table(spark, "states", [dict(state_id=i, state_name=n, market=m) for i, n, m in states]),
        table(spark, "area_codes", [dict(area_id=a, state_id=s) for a, s in areas]),
        table(spark, "coffee_products", [dict(product_id=i, product_name=n, product_type=t,
                                              product_line=line) for i, n, t, line in products]),
        table(spark, "coffee_facts", fact_rows),
    )


def orders(spark, lines, headers=(), customers=(), products=(), managers=()) -> OrderTables:
    return OrderTables(
        table(spark, "managers", list(managers)),
        table(spark, "products", list(products)),
        table(spark, "customers", list(customers)),
        table(spark, "order_headers", list(headers)),
        table(spark, "order_lines", list(lines)),
    )


def line(order_id, customer_id, product_id, **kw) -> dict:
    base = dict(order_id=order_id, customer_id=customer_id, product_id=product_id,
                priority="High", discount=D("0.10"), ship_mode="Regular Air",
                order_date=day(2011, 5, 1), ship_date=day(2011, 5, 3), ship_cost=D("1.00"),
                quantity=D("2.00"), sales=D("10.00"), loaded_at=day(2011, 5, 1, 12))
    base.update({k: (D(v) if k in ("discount", "ship_cost", "quantity", "sales") else v)
                 for k, v in kw.items()})
    return base
