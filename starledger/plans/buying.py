"""Buying behaviour: who comes back, what is bought together, and what drives returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.numeric import pct
from starledger.operators.parents import partitions_for, with_parents
from starledger.operators.quality import union_all
from starledger.operators.selection import shape
from starledger.sources.tables import OrderTables


def month(date: str) -> Column:
    """First day of the calendar month of a date column."""
    return F.trunc(date, "month")


def customer_cohort_retention(t: OrderTables) -> DataFrame:
    """Per month of first order and months since then: the customer names that bought again.

    The months of each customer id are gathered first, so a customer with any number of lines
    reaches the join as one row. Namesakes merge, and names that are NULL are one name.
    """
    own = t.order_lines.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(month("order_date")).alias("months"))
    names = (own.join(t.customers.select("customer_id", "customer_name"), "customer_id")
             .select("customer_name", F.explode("months").alias("month"))
             .groupBy("customer_name").agg(F.collect_set("month").alias("months"))
             .withColumn("cohort_month", F.array_min("months")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    buyers = (names.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("buyers")))
    sizes = names.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = buyers.join(sizes, "cohort_month").withColumn("retained_pct", pct("buyers", "cohort_size", input_scale=0))
    return shape(out, "cohort_month date, months_since int, buyers bigint, cohort_size bigint, "
                      "retained_pct decimal(38,2)")


def products_bought_together(t: OrderTables) -> DataFrame:
    """Pairs of product names that share an order, and their lift: how many times more often
    than chance they do.

    A basket holds each name once. Lines are spread by order once; the distinct names and the
    join of a basket with itself both use that.
    """
    names = t.products.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    baskets = (with_parents(t.order_lines.select("order_id", "product_id"), names, "product_id", t.order_lines)
               .select("order_id", "product_name")
               .repartition(partitions_for(t.order_lines, t.order_lines.count()), "order_id").distinct())
    one, other = (baskets.select("order_id", F.col("product_name").alias(f"product_{x}")) for x in "ab")
    both = (one.join(other.hint("merge"), "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    counts = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders"))
    for x in "ab":
        both = both.join(counts.select(F.col("product_name").alias(f"product_{x}"),
                                       F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    all_orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("orders_both") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return shape(both.withColumn("lift", lift), "product_a string, product_b string, orders_both bigint, "
                                                "orders_a bigint, orders_b bigint, lift double")


def return_drivers(t: OrderTables) -> DataFrame:
    """Return rate of order lines by priority, ship mode, segment, region and kind of product.

    Lines are counted once per customer, per product and per value of their own, in one pass;
    attributes of customers and products then join these counts, not the lines. A line counts
    under every distinct value that its customer or product is listed with.
    """
    returned = t.order_headers.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("status") == "Returned", F.lit(False))).cast("long").alias("returned"))
    own = ("priority", "ship_mode")

    def counted_by(kind: str, parent: str | None = None) -> Column:
        nothing = F.lit(None)
        return F.struct(F.lit(kind).alias("kind"), (F.col(parent) if parent else nothing).cast("long").alias("id"),
                        (nothing if parent else F.col(kind)).cast("string").alias("own_value"))

    counts = (t.order_lines.join(returned, "order_id")
              .select("returned", F.inline(F.array(
                  *map(counted_by, own), counted_by("customer", "customer_id"), counted_by("product", "product_id"))))
              .groupBy("kind", "id", "own_value")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("returned").alias("returned_lines")))

    def listed(parents: DataFrame, kind: str, attribute: str) -> DataFrame:
        return parents.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"),
                              F.lit(attribute).alias("attribute"), F.col(attribute).alias("value")).distinct()

    regions = t.customers.select("customer_id", "region_id").join(t.managers.select("region_id", "region"), "region_id")
    attributes = union_all([listed(t.customers, "customer", "segment"), listed(regions, "customer", "region")]
                           + [listed(t.products, "product", c) for c in ("category", "subcategory", "container")])
    of_lines = F.col("kind").isin(*own)
    found = counts.join(attributes, ["kind", "id"], "left").select(
        F.when(of_lines, F.col("kind")).otherwise(F.col("attribute")).alias("attribute"),
        F.when(of_lines, F.col("own_value")).otherwise(F.col("value")).alias("value"),
        "lines", "returned_lines").where(F.col("attribute").isNotNull())
    out = (found.groupBy("attribute", "value")
           .agg(F.sum("lines").alias("lines"), F.sum("returned_lines").alias("returned_lines"))
           .withColumn("returned_pct", pct("returned_lines", "lines", input_scale=0)))
    return shape(out, "attribute string, value string, lines bigint, returned_lines bigint, "
                      "returned_pct decimal(38,2)")
