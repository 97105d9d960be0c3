"""Orders over time: what is still open at the end of each day, and what came before a return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.selection import shape
from starledger.operators.timeline import latest_before, running_totals
from starledger.sources.tables import OrderTables


def open_lines_by_day(t: OrderTables) -> DataFrame:
    """Lines and sales ordered but not yet shipped at the end of every day, per ship mode.

    A line opens on the day of its order and closes on the day it ships; one shipped on the day of
    its order or before never opens. Both are summed per day first, so the running totals go over
    days, not lines. Every ship mode has a row for each day from the first order to the last order
    or shipment of all.
    """
    ordered, shipped = F.to_date("order_date"), F.to_date("ship_date")
    sales = F.coalesce("sales", F.lit(0)).cast("decimal(38,2)")
    lines = t.order_lines.where(F.col("order_date").isNotNull())
    opens = shipped.isNull() | (shipped > ordered)
    change = F.array(
        F.struct(ordered.alias("day"), F.when(opens, 1).otherwise(0).alias("open_lines"),
                 F.when(opens, sales).otherwise(0).cast("decimal(38,2)").alias("open_sales")),
        F.struct(F.coalesce(shipped, ordered).alias("day"), F.when(opens & shipped.isNotNull(), -1).otherwise(0).alias("open_lines"),
                 F.when(opens & shipped.isNotNull(), -sales).otherwise(0).cast("decimal(38,2)").alias("open_sales")))
    changes = lines.select("ship_mode", F.inline(change)).groupBy("ship_mode", "day").agg(
        F.sum("open_lines").alias("open_lines"), F.sum("open_sales").alias("open_sales"))
    span = lines.agg(F.min(ordered).alias("first"), F.max(F.greatest(ordered, shipped)).alias("last"))
    every_day = lines.select("ship_mode").distinct().select(
        "ship_mode", F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar())).alias("day"),
        F.lit(0).alias("open_lines"), F.lit(0).alias("open_sales"))
    days = changes.unionByName(every_day).groupBy("ship_mode", "day").agg(
        F.sum("open_lines").alias("open_lines"), F.sum("open_sales").alias("open_sales"))
    first = span.select("first").scalar()
    return shape(running_totals(days, ["ship_mode"], "day", ["open_lines", "open_sales"]).where(F.col("day") >= first),
                 "ship_mode string, day date, open_lines bigint, open_sales decimal(38,2)")


def purchase_before_return(t: OrderTables) -> DataFrame:
    """Each returned order of a customer name with the name's latest purchase before it.

    A purchase is one name and order, at the time of its earliest line. Lines are reduced to orders
    before they meet the names. Of purchases made at one time, the smallest order counts.
    """
    names = t.customers.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name").distinct()
    returned = t.order_headers.where(F.col("status") == "Returned").select("order_id").distinct().withColumn("returned", F.lit(True))
    purchases = (t.order_lines.where(F.col("order_date").isNotNull())
                 .groupBy("customer_id", "order_id").agg(F.min("order_date").alias("ordered_at"))
                 .join(names, "customer_id")
                 .groupBy("customer_name", "order_id").agg(F.min("ordered_at").alias("ordered_at"))
                 .join(returned, "order_id", "left").withColumn("returned", F.coalesce("returned", F.lit(False))))
    what = F.struct((-F.col("order_id")).alias("minus_id"), F.col("ordered_at"), F.col("returned"))
    found = latest_before(purchases, ["customer_name"], "ordered_at", what, "previous").where("returned")
    return shape(found.select(
        "customer_name", "order_id", "ordered_at", (-F.col("previous.minus_id")).alias("previous_order_id"),
        F.col("previous.ordered_at").alias("previous_ordered_at"),
        F.date_diff(F.to_date("ordered_at"), F.to_date("previous.ordered_at")).alias("days_between"),
        F.col("previous.returned").alias("previous_returned")),
        "customer_name string, order_id bigint, ordered_at timestamp_ntz, previous_order_id bigint, "
        "previous_ordered_at timestamp_ntz, days_between int, previous_returned boolean")
