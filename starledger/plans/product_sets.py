"""Sets of products that customers repeatedly buy in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.quality import union_all
from starledger.operators.selection import shape
from starledger.sources.tables import OrderTables, stored

_SETS = "product_names array<string>, orders bigint"


def frequent_sets(baskets: DataFrame, smallest: int = 3, least: int = 3) -> DataFrame:
    """Sets of at least ``smallest`` items that at least ``least`` baskets hold in full.

    ``baskets`` has one row per order_id and item. Sets grow by one item per step: two frequent sets
    of an order that differ in their last item alone make the next one. Orders without a frequent set
    drop out, so each step reads only what the step before left. A step costs two shuffles, by order
    and by set; the steps end when no set is frequent, at the latest with the largest basket.
    """
    spark = baskets.sparkSession
    found = baskets.select("order_id", F.array("item").alias("items"))
    results, size = [spark.createDataFrame([], _SETS)], 1
    while True:
        frequent = found.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least)
        kept = stored(found.join(frequent, "items"), "frequent-sets")
        if size >= smallest:
            results.append(kept.groupBy("items").agg(F.first("orders").alias("orders")).withColumnRenamed("items", "product_names"))
        if kept.isEmpty():
            return union_all(results)
        head, last = F.slice("items", 1, size - 1), F.element_at("items", -1)
        one = kept.select("order_id", head.alias("head"), last.alias("last"))
        other = kept.select("order_id", head.alias("head"), last.alias("next"))
        found = one.join(other, ["order_id", "head"]).where(F.col("last") < F.col("next")).select(
            "order_id", F.concat("head", F.array("last", "next")).alias("items"))
        size += 1


def product_sets_bought_together(t: OrderTables) -> DataFrame:
    """Sets of three or more product names that at least three orders hold in full, with their lift.

    The lift says how many times more often than chance the names meet. An order counts each name once.
    """
    names = t.products.where(F.col("product_name").isNotNull()).select("product_id", F.col("product_name").alias("item")).distinct()
    baskets = stored(t.order_lines.select("order_id", "product_id").distinct().join(names, "product_id")
                     .select("order_id", "item").distinct(), "baskets")
    sets = frequent_sets(baskets)
    orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    alone = baskets.groupBy("item").agg((F.count(F.lit(1)) / orders).alias("share"))
    chance = (sets.select("product_names", "orders", F.explode("product_names").alias("item")).join(alone, "item")
              .groupBy("product_names", "orders").agg(F.product("share").alias("chance")))
    return chance.select("product_names", F.size("product_names").alias("set_size"), "orders",
                         (F.col("orders") / orders / F.col("chance")).alias("lift"))
