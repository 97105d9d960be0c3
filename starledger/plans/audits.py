"""Audits of the raw order tables against their declared contracts, and the manager delete.

Each audit reads the tables as given (unvalidated) and reports what breaks a declared
constraint: repeated or NULL keys, references without a parent, values outside a list,
strings over their byte limit and numbers over their precision. The delete of managers of
disallowed regions follows the declared cascade (managers -> customers) and the declared
absence of one (customers -> order lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.quality import (
    conform,
    domain_checks,
    failing_values,
    key_violations,
    length_checks,
    orphans,
    precision_checks,
    union_all,
)
from starledger.operators.selection import shape
from starledger.sources.schemas import ORDER_CONTRACTS, REGIONS
from starledger.sources.tables import OrderTables

PARENT_TABLES = ("managers", "products", "customers", "order_headers")


def order_line_key_violations(t: OrderTables) -> DataFrame:
    """Order-line keys (order, customer, product) that repeat or have a NULL part."""
    out = key_violations(t.order_lines, list(ORDER_CONTRACTS["order_lines"].key))
    return shape(out, "order_id bigint, customer_id bigint, product_id bigint, "
                      "row_count bigint, versions bigint")


def dimension_key_violations(t: OrderTables) -> DataFrame:
    """Primary-key values of the four parent tables that repeat or are NULL."""
    frames = []
    for name in PARENT_TABLES:
        (key,) = ORDER_CONTRACTS[name].key
        found = key_violations(getattr(t, name), [key])
        frames.append(found.select(F.lit(name).alias("table_name"),
                                   F.col(key).alias("key_id"), "row_count", "versions"))
    return shape(union_all(frames), "table_name string, key_id bigint, row_count bigint, "
                                    "versions bigint")


def orphan_references(t: OrderTables) -> DataFrame:
    """Foreign-key values with no parent row (parents taken as given); NULL passes."""
    frames = []
    for child, contract in ORDER_CONTRACTS.items():
        for column, (parent, parent_column) in contract.references.items():
            found = orphans(getattr(t, child), column, getattr(t, parent), parent_column)
            frames.append(found.select(F.lit(child).alias("child_table"),
                                       F.lit(column).alias("child_column"),
                                       "missing_id", "row_count"))
    return shape(union_all(frames), "child_table string, child_column string, "
                                    "missing_id bigint, row_count bigint")


def _per_table(t: OrderTables, checks_of, value_type: str = "string") -> DataFrame:
    frames = [
        failing_values(getattr(t, name), name, checks_of(contract), value_type)
        for name, contract in ORDER_CONTRACTS.items()
    ]
    return union_all(frames)


def domain_violations(t: OrderTables) -> DataFrame:
    """Values outside the allowed lists, compared exactly; NULL and '' pass."""
    return shape(_per_table(t, domain_checks),
                 "table_name string, column_name string, value string, row_count bigint")


def length_violations(t: OrderTables) -> DataFrame:
    """String values longer than their declared limit in UTF-8 bytes."""
    limits = F.create_map(
        *[
            item
            for name, contract in ORDER_CONTRACTS.items()
            for column, n in contract.byte_limits.items()
            for item in (F.lit(f"{name}.{column}"), F.lit(n))
        ]
    )
    out = _per_table(t, length_checks).select(
        "table_name",
        "column_name",
        "value",
        F.octet_length("value").alias("byte_length"),
        limits[F.concat_ws(".", "table_name", "column_name")].alias("byte_limit"),
        "row_count",
    )
    return shape(out, "table_name string, column_name string, value string, byte_length int, "
                      "byte_limit int, row_count bigint")


def precision_violations(t: OrderTables) -> DataFrame:
    """Numbers that, rounded to their declared scale, need more integer digits than declared."""
    return shape(_per_table(t, precision_checks, "decimal(38,3)"),
                 "table_name string, column_name string, value decimal(38,3), row_count bigint")


def conform_order_line_numbers(t: OrderTables) -> DataFrame:
    """Order-line numbers conformed to their declared precision and scale.

    Each number is rounded half away from zero to its scale, or NULL when it overflows;
    ``overflow`` is set when a non-NULL input became NULL. Quantity has no limit.
    """
    precision = ORDER_CONTRACTS["order_lines"].precision
    conformed = {c: conform(c, p, s) for c, (p, s) in precision.items()}
    overflow = F.lit(False)
    for c, value in conformed.items():
        overflow = overflow | (F.col(c).isNotNull() & value.isNull())
    out = t.order_lines.select(
        "order_id", "customer_id", "product_id",
        *[value.alias(c) for c, value in conformed.items()],
        "quantity",
        overflow.alias("overflow"),
    )
    return shape(out, "order_id bigint, customer_id bigint, product_id bigint, "
                      "discount decimal(3,2), ship_cost decimal(5,2), sales decimal(8,2), "
                      "quantity decimal(12,2), overflow boolean")


# --- the manager delete ---------------------------------------------------------------


def disallowed_managers(t: OrderTables, allowed: tuple[str, ...] = REGIONS) -> DataFrame:
    """Managers to delete: a non-NULL region outside the allowed list."""
    return t.managers.where(F.col("region").isNotNull() & ~F.col("region").isin(*allowed))


def cascaded_customers(t: OrderTables, managers: DataFrame) -> DataFrame:
    """Customer rows removed with ``managers`` by the declared cascade."""
    return t.customers.join(managers.select("region_id"), "region_id", "left_semi")


def manager_delete_blockers(t: OrderTables, managers: DataFrame | None = None) -> DataFrame:
    """Order lines whose customer would be removed by the cascade, so the delete must fail.

    One row per distinct line key, with the region of the cascaded customer and how many
    blocking rows carry that key.
    """
    managers = disallowed_managers(t) if managers is None else managers
    cascaded = cascaded_customers(t, managers).select("customer_id", "region_id").distinct()
    out = (
        t.order_lines.select("order_id", "customer_id", "product_id")
        .join(cascaded, "customer_id")
        .groupBy("order_id", "customer_id", "product_id", "region_id")
        .agg(F.count(F.lit(1)).alias("line_rows"))
    )
    return shape(out, "order_id bigint, customer_id bigint, product_id bigint, region_id bigint, "
                      "line_rows bigint")


def manager_cascade_delete(t: OrderTables, out_dir: str,
                           managers: DataFrame | None = None) -> DataFrame:
    """Delete managers of disallowed regions with their customers, or refuse it as a whole.

    Blockers are counted before anything is written. When a blocking order line exists,
    nothing is written and every table keeps its rows. Otherwise the surviving managers
    and customers are written to ``out_dir`` (the inputs are never overwritten); order
    lines are unchanged by the delete and are not copied.
    """
    spark = t.managers.sparkSession
    managers = disallowed_managers(t) if managers is None else managers
    blocked = manager_delete_blockers(t, managers).limit(1).count() > 0
    survivors = {
        "managers": t.managers.join(managers.select("region_id"), "region_id", "left_anti"),
        "customers": t.customers.join(managers.select("region_id"), "region_id", "left_anti"),
    }
    if not blocked:
        for name, df in survivors.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        survivors = {n: spark.read.parquet(f"{out_dir}/{n}") for n in survivors}
    frames = []
    for name in ("managers", "customers", "order_lines"):
        before = getattr(t, name).agg(F.count(F.lit(1)).alias("rows_before"))
        after_df = getattr(t, name) if blocked or name not in survivors else survivors[name]
        after = after_df.agg(F.count(F.lit(1)).alias("rows_after"))
        frames.append(
            before.select(
                F.lit(name).alias("table_name"), "rows_before",
                after.scalar().alias("rows_after"), F.lit(blocked).alias("blocked"),
            )
        )
    return shape(union_all(frames), "table_name string, rows_before bigint, rows_after bigint, "
                                    "blocked boolean")
