WITH baskets AS (
  SELECT DISTINCT order_id, product_name FROM order_lines JOIN products USING (product_id)
  WHERE product_name IS NOT NULL
), orders_of AS (
  SELECT product_name, count(*) AS n FROM baskets GROUP BY 1
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_both,
  any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_name < b.product_name
JOIN orders_of na ON na.product_name = a.product_name JOIN orders_of nb ON nb.product_name = b.product_name
GROUP BY 1, 2
