"""Repair of spelling variants in the order tables, with a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.text import ascii_lower, tidied
from starledger.operators.quality import union_all
from starledger.operators.selection import shape
from starledger.plans.validation import validate_orders
from starledger.sources.schemas import ORDER_CONTRACTS, SCHEMAS
from starledger.sources.tables import OrderTables

NAMES = {"customers": "customer_name", "products": "product_name"}
RETURNED = {"order_headers": {"status": ("Returned",)}}
_LOG = "table_name string, column_name string, old_value string, new_value string, row_count bigint"


def repaired(column: str, allowed: tuple[str, ...] | None) -> Column:
    """The tidied name; with a list of allowed values the one that is meant, else the value as stored."""
    if allowed is None:
        return tidied(column)
    lower = ascii_lower(tidied(column))
    meant = F.when(lower.isNull(), F.lit(None).cast("string"))
    for value in allowed:
        meant = meant.when(lower == value.lower(), value)
    return meant.otherwise(F.col(column))


def repair_order_values(spark: SparkSession, t: OrderTables, out_dir: str) -> DataFrame:
    """Write the five repaired tables to ``<out_dir>/<table>`` and the log to ``<out_dir>/changes``.

    Returns the log: one row per changed value with the number of rows it stood in. A rerun
    replaces the outputs; repairing repaired tables changes nothing.
    """
    logs = []
    for name, contract in ORDER_CONTRACTS.items():
        rows = getattr(t, name)
        lists = {**contract.domains, **RETURNED.get(name, {}), **({NAMES[name]: None} if name in NAMES else {})}
        new = {column: repaired(column, allowed) for column, allowed in lists.items()}
        rows.withColumns(new).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        changes = F.array(*(F.when(~F.col(c).eqNullSafe(value), F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("old_value"), value.alias("new_value")))
            for c, value in new.items()))
        logs.append(rows.select(F.inline(F.array_compact(changes)))
                    .groupBy("column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("row_count"))
                    .withColumn("table_name", F.lit(name)))
    log = shape(union_all(logs), _LOG)
    log.write.mode("overwrite").parquet(f"{out_dir}/changes")
    return spark.read.schema(log.schema).parquet(f"{out_dir}/changes")


def repaired_load(spark: SparkSession, t: OrderTables, out_dir: str) -> DataFrame:
    """Repair the order tables, load what is valid then, and count the violations before and after.

    Writes the repaired tables and the log of changes below ``<out_dir>/repaired``, and every row with
    the rules it fails below ``<out_dir>/loaded``; the tables as given are judged below ``<out_dir>/raw``.
    """
    repair_order_values(spark, t, f"{out_dir}/repaired")
    better = t.replace(**{n: spark.read.schema(SCHEMAS[n]).parquet(f"{out_dir}/repaired/{n}") for n in ORDER_CONTRACTS})
    runs = {"raw": validate_orders(spark, t, f"{out_dir}/raw"), "repaired": validate_orders(spark, better, f"{out_dir}/loaded")}
    counts = union_all([found.withColumn("run", F.lit(run)) for run, found in runs.items()])
    return counts.groupBy("table_name", "rule").agg(*(
        F.coalesce(F.sum(F.when(F.col("run") == run, F.col("violations"))), F.lit(0)).alias(f"violations_{run}") for run in runs))
