"""Declared schemas of the coffee and orders star schemas, and the orders table contracts.

Raw tables are always read under these schemas, never inferred. The contracts record what
the orders DDL declares: primary keys, references, allowed values, byte limits of strings
and the precision and scale of numbers. The audits in ``operators.quality`` enforce them
as bulk Spark jobs, since Parquet tables cannot hold constraints.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MEASURE = _dec(18, 2)

COFFEE_SCHEMAS: dict[str, T.StructType] = {
    "states": _schema(("state_id", L), ("state_name", S), ("market", S)),
    "area_codes": _schema(("area_id", L), ("state_id", L)),
    "coffee_products": _schema(
        ("product_id", L), ("product_name", S), ("product_type", S), ("product_line", S)
    ),
    "coffee_facts": _schema(
        ("area_id", L),
        ("product_id", L),
        ("fact_date", TS),
        ("sales", MEASURE),
        ("profit", MEASURE),
        ("marketing_cost", MEASURE),
        ("budget_sales", MEASURE),
        ("budget_profit", MEASURE),
    ),
}

ORDER_SCHEMAS: dict[str, T.StructType] = {
    "managers": _schema(("region_id", L), ("region", S), ("manager", S)),
    "products": _schema(
        ("product_id", L),
        ("product_name", S),
        ("category", S),
        ("subcategory", S),
        ("container", S),
        ("unit_price", _dec(12, 2)),
        ("margin", _dec(9, 3)),
    ),
    "customers": _schema(
        ("customer_id", L),
        ("customer_name", S),
        ("region_id", L),
        ("state", S),
        ("city", S),
        ("zip", T.IntegerType()),
        ("segment", S),
    ),
    "order_headers": _schema(("order_id", L), ("status", S)),
    "order_lines": _schema(
        ("order_id", L),
        ("customer_id", L),
        ("product_id", L),
        ("priority", S),
        ("discount", _dec(5, 3)),
        ("ship_mode", S),
        ("order_date", TS),
        ("ship_date", TS),
        ("ship_cost", _dec(9, 2)),
        ("quantity", _dec(12, 2)),
        ("sales", _dec(12, 2)),
        ("loaded_at", TS),
    ),
}

SCHEMAS: dict[str, T.StructType] = {**COFFEE_SCHEMAS, **ORDER_SCHEMAS}

COFFEE_TABLES = tuple(COFFEE_SCHEMAS)
ORDER_TABLES = tuple(ORDER_SCHEMAS)

# Allowed values of the six declared value checks, in the order the DDL lists them.
REGIONS = ("East", "South", "Central", "West")
CATEGORIES = ("Technology", "Furniture", "Office Supplies")
CONTAINERS = (
    "Jumbo Drum", "Medium Box", "Jumbo Box", "Wrap Bag", "Large Box", "Small Box", "Small Pack",
)
SEGMENTS = ("Home Office", "Corporate", "Small Business", "Consumer")
PRIORITIES = ("Low", "Medium", "High", "Critical", "Not Specified")
SHIP_MODES = ("Regular Air", "Delivery Truck", "Express Air")


@dataclass(frozen=True)
class TableContract:
    """What the DDL declares for one table."""

    name: str
    key: tuple[str, ...]
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    byte_limits: dict[str, int] = field(default_factory=dict)
    precision: dict[str, tuple[int, int]] = field(default_factory=dict)


ORDER_CONTRACTS: dict[str, TableContract] = {
    "managers": TableContract(
        "managers",
        key=("region_id",),
        domains={"region": REGIONS},
        byte_limits={"region": 10, "manager": 10},
    ),
    "products": TableContract(
        "products",
        key=("product_id",),
        domains={"category": CATEGORIES, "container": CONTAINERS},
        byte_limits={"product_name": 100, "category": 30, "subcategory": 30, "container": 20},
        precision={"unit_price": (7, 2), "margin": (5, 3)},
    ),
    "order_headers": TableContract(
        "order_headers", key=("order_id",), byte_limits={"status": 10}
    ),
    "customers": TableContract(
        "customers",
        key=("customer_id",),
        references={"region_id": ("managers", "region_id")},
        domains={"segment": SEGMENTS},
        byte_limits={"customer_name": 35, "state": 20, "city": 20, "segment": 15},
        precision={"region_id": (1, 0), "zip": (5, 0)},
    ),
    "order_lines": TableContract(
        "order_lines",
        key=("order_id", "customer_id", "product_id"),
        references={
            "order_id": ("order_headers", "order_id"),
            "customer_id": ("customers", "customer_id"),
            "product_id": ("products", "product_id"),
        },
        domains={"priority": PRIORITIES, "ship_mode": SHIP_MODES},
        byte_limits={"priority": 15, "ship_mode": 15},
        precision={"discount": (3, 2), "ship_cost": (5, 2), "sales": (8, 2)},
    ),
}

# Parents before children, so that a rejected parent can reject its children.
VALIDATION_ORDER = ("managers", "products", "order_headers", "customers", "order_lines")
