"""The retail-order analyses: returns, customers, category mix, price gaps and product ranks.

Every analysis takes the five raw order tables (``OrderTables``), unvalidated, and returns
a DataFrame with its declared output columns. Joins are inner over rows as given, so a
parent id listed twice multiplies its lines. Customers and products are grouped by *name*,
compared exactly, so namesakes merge.

Order lines are the largest table and are skewed (one customer holds a tenth of all
lines), so lines are always summed at the grain of the join key before they meet a parent
table. Because each parent row receives the full sums of its key, this is exact even when
a parent id is listed twice.

*Returned* means the header status is exactly ``Returned``. The *expected price* of a line
is ``unit_price * quantity * (1 - discount) + ship_cost``, NULL if any part is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starledger.functions.numeric import in_years, pct, round_ratio, unscaled
from starledger.operators.parents import with_parents
from starledger.operators.selection import shape, smallest_first, top_ranked
from starledger.sources.tables import OrderTables

RETURNED = "Returned"
DIGIT = r"[0-9]"


def returned_headers(t: OrderTables) -> DataFrame:
    """Per order id, how many header rows say exactly ``Returned`` (a join multiplier)."""
    return (
        t.order_headers.where(F.col("status") == RETURNED)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("returned_copies"))
    )


def customer_names(t: OrderTables) -> DataFrame:
    return t.customers.select("customer_id", "customer_name")


# --- returns --------------------------------------------------------------------------


def return_rate(t: OrderTables) -> DataFrame:
    """Fraction of header rows whose status is exactly ``Returned``, at 4 places."""
    out = t.order_headers.agg(
        F.count_if(F.col("status") == RETURNED).alias("returned"),
        F.count(F.lit(1)).alias("headers"),
    ).select(round_ratio("returned", "headers", digits=4, input_scale=0).alias("returned_fraction"))
    return shape(out, "returned_fraction decimal(38,4)")


def returned_sales(t: OrderTables) -> DataFrame:
    """Sales on the lines of returned orders; a Returned header listed twice counts twice."""
    per_order = t.order_lines.groupBy("order_id").agg(F.sum("sales").alias("sales"))
    out = per_order.join(returned_headers(t), "order_id").agg(
        F.sum(F.col("sales") * F.col("returned_copies")).alias("returned_sales")
    )
    return shape(out, "returned_sales decimal(38,2)")


def returned_lines_by_customer(t: OrderTables) -> DataFrame:
    """Per customer id: joined (Returned header, line) rows and their sales."""
    return (
        t.order_lines.select("order_id", "customer_id", "sales")
        .join(returned_headers(t), "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("returned_copies").alias("returned_lines"),
            F.sum(F.col("sales") * F.col("returned_copies")).alias("returned_sales"),
        )
    )


def top_returning_customers(t: OrderTables, k: int = 5) -> DataFrame:
    """Customer names ranked in the top ``k`` by returned order *lines*, ties kept."""
    cand = (
        returned_lines_by_customer(t)
        .join(customer_names(t), "customer_id")
        .groupBy("customer_name")
        .agg(F.sum("returned_lines").alias("returned_lines"))
    )
    out = top_ranked(cand, "returned_lines", k)
    return shape(out, "customer_name string, returned_lines bigint")


def top_returning_customers_by_orders(t: OrderTables, k: int = 5) -> DataFrame:
    """Customer names ranked in the top ``k`` by distinct returned orders, ties kept."""
    orders = t.order_lines.select("order_id", "customer_id").join(
        returned_headers(t).select("order_id"), "order_id", "left_semi"
    ).distinct()
    cand = (
        orders.join(customer_names(t), "customer_id")
        .groupBy("customer_name")
        .agg(F.count_distinct("order_id").alias("returned_orders"))
    )
    out = top_ranked(cand, "returned_orders", k)
    return shape(out, "customer_name string, returned_orders bigint")


def customer_return_profile(t: OrderTables) -> DataFrame:
    """Per customer name: lines and sales in total and on returned orders, and the
    returned share of sales.

    Lines are read once and summed per customer and order before they meet the headers.
    """
    per_order = t.order_lines.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")
    )
    per_id = per_order.join(returned_headers(t), "order_id", "left").groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("total_sales"),
        F.sum(F.col("lines") * F.col("returned_copies")).alias("returned_lines"),
        F.sum(F.col("sales") * F.col("returned_copies")).alias("returned_sales"),
    )
    out = (
        per_id.join(customer_names(t), "customer_id")
        .groupBy("customer_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("total_sales").alias("total_sales"),
            F.coalesce(F.sum("returned_lines"), F.lit(0)).alias("returned_lines"),
            F.sum("returned_sales").alias("returned_sales"),
        )
        .withColumn("returned_pct", pct("returned_sales", "total_sales"))
    )
    return shape(out, "customer_name string, lines bigint, total_sales decimal(38,2), "
                      "returned_lines bigint, returned_sales decimal(38,2), "
                      "returned_pct decimal(38,2)")


# --- customers ------------------------------------------------------------------------


def name_sales(t: OrderTables) -> DataFrame:
    """Per customer name, sales over all its lines (no product join)."""
    per_id = t.order_lines.groupBy("customer_id").agg(F.sum("sales").alias("sales"))
    return (
        per_id.join(customer_names(t), "customer_id")
        .groupBy("customer_name")
        .agg(F.sum("sales").alias("name_sales"))
    )


def top_customers(t: OrderTables, k: int = 10) -> DataFrame:
    """Customer names ranked in the top ``k`` by total sales, returns included, ties kept."""
    cand = name_sales(t).withColumnRenamed("name_sales", "total_sales")
    out = top_ranked(cand, "total_sales", k)
    return shape(out, "customer_name string, total_sales decimal(38,2)")


def category_sales(t: OrderTables) -> DataFrame:
    """Per (customer name, category), sales over lines with a listed product and customer."""
    per_cat = (
        t.order_lines.select("customer_id", "product_id", "sales")
        .join(t.products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("sales").alias("sales"))
    )
    return (
        per_cat.join(customer_names(t), "customer_id")
        .groupBy("customer_name", "category")
        .agg(F.sum("sales").alias("category_sales"))
    )


def customer_category_mix(t: OrderTables) -> DataFrame:
    """Per customer name and category bought: sales and the category's share of the name's
    sales (the name's total is taken without the product join)."""
    out = category_sales(t).join(name_sales(t), "customer_name").withColumn(
        "share_pct", pct("category_sales", "name_sales")
    )
    return shape(out, "customer_name string, category string, category_sales decimal(38,2), "
                      "share_pct decimal(38,2)")


def low_share_categories(t: OrderTables, max_pct: int = 10) -> DataFrame:
    """Categories making up under ``max_pct`` percent (rounded) of a name's sales."""
    out = customer_category_mix(t).where(F.col("share_pct") < max_pct).orderBy("customer_name")
    return out


def all_category_buyers(t: OrderTables, categories: int = 3) -> DataFrame:
    """Percentage of purchasing customer names that bought exactly ``categories``
    distinct non-NULL categories."""
    cats = (
        t.order_lines.select("customer_id", "product_id").join(t.products.select("product_id", "category"), "product_id")
        .select("customer_id", "category")
        .distinct()
        .join(customer_names(t), "customer_id")
        .groupBy("customer_name")
        .agg(F.count_distinct("category").alias("categories"))
    )
    out = cats.agg(
        F.count_if(F.col("categories") == categories).alias("all_buyers"),
        F.count(F.lit(1)).alias("buyers"),
    ).select(pct("all_buyers", "buyers", input_scale=0).alias("all_categories_pct"))
    return shape(out, "all_categories_pct decimal(38,2)")


def approx_category_reach(t: OrderTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer names buying each category (HyperLogLog++).

    ``rsd`` is the relative standard error; 0.01 keeps estimates well within 5%. The
    sketch is mergeable, so it is built map-side and never collects a group in one task.
    """
    out = (
        t.order_lines.select("customer_id", "product_id").join(t.products.select("product_id", "category"), "product_id")
        .join(customer_names(t), "customer_id")
        .groupBy("category")
        .agg(F.approx_count_distinct("customer_name", rsd).cast("double").alias("buyers_estimate"))
    )
    return shape(out, "category string, buyers_estimate double")


def region_segment_sales(t: OrderTables) -> DataFrame:
    """Per region, manager and customer segment: joined line count and sales."""
    per_id = t.order_lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")
    )
    out = (
        per_id.join(t.customers.select("customer_id", "region_id", "segment"), "customer_id")
        .join(t.managers, "region_id")
        .groupBy("region", "manager", "segment")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    )
    return shape(out, "region string, manager string, segment string, lines bigint, "
                      "sales decimal(38,2)")


# --- expected price -------------------------------------------------------------------


def _priced(c: Column) -> Column:
    return F.col("quantity").isNotNull() & F.col("discount").isNotNull() & F.col(
        "ship_cost"
    ).isNotNull() & c


def price_parts(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the line sums from which the expected price of any product row follows.

    For a product row with unit price ``u``, the sum of expected prices of its lines is
    ``u * sum(quantity * (1 - discount)) + sum(ship_cost)`` over the lines whose parts are
    all present: exact, so lines can be summed before they are joined to products.
    """
    priced = _priced(F.lit(True))
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.count("sales").alias("sales_n"),
        F.sum(F.when(priced, F.col("quantity") * (F.lit(1) - F.col("discount")))).alias("qty_net"),
        F.sum(F.when(priced, F.col("ship_cost"))).alias("ship"),
        F.count_if(priced).alias("priced_n"),
    )


def with_expected(parts: DataFrame) -> DataFrame:
    """Add ``expected`` (sum of expected prices, scale 7) and ``expected_n`` to
    ``price_parts`` joined to products."""
    has_price = F.col("unit_price").isNotNull() & (F.col("priced_n") > 0)
    expected = F.col("unit_price") * F.col("qty_net").cast(DecimalType(24, 5)) + F.col(
        "ship"
    ).cast(DecimalType(30, 2))
    return parts.withColumn("expected", F.when(has_price, expected)).withColumn(
        "expected_n", F.when(F.col("unit_price").isNotNull(), F.col("priced_n")).otherwise(0)
    )


def exact_gap(actual: Column, expected: Column) -> Column:
    """``actual - expected`` keeping all 7 decimals (a wider result would be cut to 6)."""
    return actual.cast(DecimalType(30, 2)) - expected.cast(DecimalType(37, 7))


def line_expected_price() -> Column:
    return F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.col("discount")) + F.col(
        "ship_cost"
    )


def total_price_gap(t: OrderTables) -> DataFrame:
    """Sum of sales minus sum of expected price over lines with a listed product."""
    joined = with_expected(price_parts(t.order_lines, ["product_id"]).join(t.products, "product_id"))
    out = joined.agg(exact_gap(F.sum("sales"), F.sum("expected")).alias("total_diff"))
    return shape(out, "total_diff decimal(38,7)")


def product_price_reconciliation(t: OrderTables) -> DataFrame:
    """Per product id: actual sales against expected list price, the gap and its percent."""
    joined = with_expected(price_parts(t.order_lines, ["product_id"]).join(t.products, "product_id"))
    out = (
        joined.groupBy("product_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("sales").alias("actual"),
            F.sum("expected").alias("expected_total"),
        )
        .withColumn("diff", exact_gap(F.col("actual"), F.col("expected_total")))
        .withColumn("diff_pct", pct("diff", "expected_total", input_scale=7))
    )
    return shape(out, "product_id bigint, lines bigint, actual decimal(38,2), "
                      "expected_total decimal(38,7), diff decimal(38,7), diff_pct decimal(38,2)")


def price_gap_by_manager(t: OrderTables) -> DataFrame:
    """Per region and manager: mean actual and expected line price (2 places) and the
    percentage gap of the unrounded means."""
    # Priced line by line, so that lines collapse to their customers in one shuffle.
    priced = t.order_lines.join(t.products.select("product_id", "unit_price"), "product_id").withColumn(
        "expected", line_expected_price())
    per_customer = priced.groupBy("customer_id").agg(
        F.sum("sales").alias("s_a"), F.count("sales").alias("n_a"),
        F.sum("expected").alias("s_e"), F.count("expected").alias("n_e"))
    sums = (
        per_customer.join(t.customers.select("customer_id", "region_id"), "customer_id")
        .join(t.managers, "region_id").groupBy("region", "manager")
        .agg(*(F.sum(c).alias(c) for c in ("s_a", "n_a", "s_e", "n_e")))
    )
    # (s_a/n_a - s_e/n_e) / (s_e/n_e) = (s_a*n_e - s_e*n_a) / (n_a*s_e), on exact integers.
    s_a, s_e = unscaled("s_a", 7), unscaled("s_e", 7)
    n_a, n_e = unscaled("n_a", 0), unscaled("n_e", 0)
    out = (
        sums.withColumn("avg_actual", round_ratio("s_a", "n_a", digits=2, input_scale=2))
        .withColumn("avg_expected", round_ratio("s_e", "n_e", digits=2, input_scale=7))
        .withColumn(
            "diff_pct",
            F.when(
                (F.col("n_a") > 0) & (F.col("n_e") > 0),
                round_ratio(s_a * n_e - s_e * n_a, n_a * s_e, factor=100, input_scale=0),
            ),
        )
        .orderBy(smallest_first("diff_pct"))
    )
    return shape(out, "region string, manager string, avg_actual decimal(38,2), "
                      "avg_expected decimal(38,2), diff_pct decimal(38,2)")


# --- products -------------------------------------------------------------------------


def products_with_digits(t: OrderTables, pattern: str = DIGIT) -> DataFrame:
    """Product rows whose name contains an ASCII digit; repeats and namesakes kept."""
    return shape(t.products.where(F.col("product_name").rlike(pattern)), "product_name string")


def product_sales(lines: DataFrame, t: OrderTables, extra_keys: list[str] = ()) -> DataFrame:
    """Per product name (and ``extra_keys``), sales over lines with a listed product."""
    per_id = lines.groupBy("product_id", *extra_keys).agg(F.sum("sales").alias("sales"))
    return (
        per_id.join(t.products.select("product_id", "product_name"), "product_id")
        .groupBy(*extra_keys, "product_name")
        .agg(F.sum("sales").alias("total_sales"))
    )


def top_products_in_year(t: OrderTables, year: int = 2011, k: int = 5) -> DataFrame:
    """Product names ranked in the top ``k`` by sales on lines ordered in ``year``."""
    lines = t.order_lines.where(in_years("order_date", year))
    out = top_ranked(product_sales(lines, t), "total_sales", k)
    return shape(out, "rank int, product_name string, total_sales decimal(38,2)")


def top_products_each_year(t: OrderTables, k: int = 5) -> DataFrame:
    """For every order year, product names ranked in the top ``k`` by sales, ties kept."""
    lines = t.order_lines.withColumn("order_year", F.year("order_date"))
    out = top_ranked(product_sales(lines, t, ["order_year"]), "total_sales", k, ["order_year"])
    return shape(out, "order_year int, rank int, product_name string, total_sales decimal(38,2)")


def worst_selling_products(t: OrderTables, k: int = 5) -> DataFrame:
    """Product names ranked in the bottom ``k`` by sales (NULL largest); never-sold absent."""
    out = top_ranked(product_sales(t.order_lines, t), "total_sales", k, descending=False)
    return shape(out, "rank int, product_name string, total_sales decimal(38,2)")


def top_margin_products(t: OrderTables, k: int = 10) -> DataFrame:
    """Product names ranked in the top ``k`` by the exact sum of sales times margin."""
    per_id = t.order_lines.groupBy("product_id").agg(F.sum("sales").alias("sales"))
    cand = (
        per_id.join(t.products.select("product_id", "product_name", "margin"), "product_id")
        .groupBy("product_name")
        .agg(F.sum(F.col("sales") * F.col("margin")).alias("total_margin"))
    )
    out = top_ranked(cand, "total_margin", k)
    return shape(out, "rank int, product_name string, total_margin decimal(38,5)")


# --- wide table -----------------------------------------------------------------------


def order_lines_enriched(t: OrderTables) -> DataFrame:
    """Every line joined to its header, customer, region manager and product, with its
    exact expected price and order year; repeated parents multiply lines."""
    customers = t.customers.select("customer_id", "customer_name", "segment", "region_id")
    products = t.products.select("product_id", "product_name", "category", "unit_price", "margin")
    out = with_parents(t.order_lines, t.order_headers, "order_id", t.order_lines)
    out = with_parents(out, customers.join(t.managers, "region_id"), "customer_id", t.order_lines)
    out = (
        with_parents(out, products, "product_id", t.order_lines)
        .withColumn("expected", line_expected_price())
        .withColumn("order_year", F.year("order_date"))
    )
    return shape(out, "order_id bigint, customer_id bigint, product_id bigint, priority string, "
                      "discount decimal(5,3), ship_mode string, order_date timestamp_ntz, "
                      "ship_date timestamp_ntz, ship_cost decimal(9,2), quantity decimal(12,2), "
                      "sales decimal(12,2), loaded_at timestamp_ntz, status string, "
                      "customer_name string, segment string, region string, manager string, "
                      "product_name string, category string, unit_price decimal(12,2), "
                      "margin decimal(9,3), expected decimal(38,7), order_year int")


# --- shipping and arrival -------------------------------------------------------------


def ship_delay_by_mode(t: OrderTables) -> DataFrame:
    """Per ship mode (as stored, NULL a group): lines, lines with both dates, lines shipped
    before they were ordered, and the mean delay in calendar days at 2 places."""
    dated = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    delay = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    out = (
        t.order_lines.groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(dated).alias("dated_lines"),
            F.count_if(dated & (F.col("ship_date") < F.col("order_date"))).alias(
                "shipped_before_order"),
            F.sum(F.when(dated, delay)).alias("delay_days"),
        )
        .withColumn("avg_delay_days",
                    round_ratio("delay_days", "dated_lines", digits=2, input_scale=0))
    )
    return shape(out, "ship_mode string, lines bigint, dated_lines bigint, "
                      "shipped_before_order bigint, avg_delay_days decimal(38,2)")


def late_arrivals_by_month(t: OrderTables, late_days: int = 30) -> DataFrame:
    """Per calendar month of arrival (``loaded_at``): lines, lines arriving more than
    ``late_days`` days after their order date, their sales and their share of the lines."""
    late = F.col("order_date").isNotNull() & (
        F.datediff(F.to_date("loaded_at"), F.to_date("order_date")) > late_days)
    out = (
        t.order_lines.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.sum(F.when(late, F.col("sales"))).alias("late_sales"),
        )
        .withColumn("late_pct", pct("late_lines", "lines", input_scale=0))
    )
    return shape(out, "arrival_month date, lines bigint, late_lines bigint, "
                      "late_sales decimal(38,2), late_pct decimal(38,2)")


def customer_recency_segments(t: OrderTables, active_days: int = 90,
                              lapsing_days: int = 365) -> DataFrame:
    """Per customer name: first and last order date, distinct orders, sales, days from the
    last order to the latest order date in the data, and a recency segment.

    Segments: ``active`` within ``active_days``, ``lapsing`` within ``lapsing_days``,
    ``lapsed`` beyond, ``unknown`` for names whose lines carry no order date. Namesakes merge:
    an order of two ids with one name counts once for that name.
    """
    day = F.to_date("order_date")
    per_id = t.order_lines.groupBy("customer_id", "order_id").agg(
        F.min(day).alias("first_order"), F.max(day).alias("last_order"), F.sum("sales").alias("sales"))
    per_order = per_id.join(customer_names(t), "customer_id").groupBy("customer_name", "order_id").agg(
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"), F.sum("sales").alias("sales"))
    per_name = per_order.groupBy("customer_name").agg(
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.count("order_id").alias("orders"), F.sum("sales").alias("sales"),
    )
    as_of = t.order_lines.agg(F.max(day)).scalar()
    days = F.datediff(as_of, F.col("last_order"))
    out = per_name.withColumn("days_since_last", days).withColumn(
        "segment",
        F.when(F.col("last_order").isNull(), "unknown")
        .when(days <= active_days, "active")
        .when(days <= lapsing_days, "lapsing")
        .otherwise("lapsed"),
    )
    return shape(out, "customer_name string, first_order date, last_order date, orders bigint, "
                      "sales decimal(38,2), days_since_last int, segment string")
