-- Per product id: actual sales against expected list price, with gap and percentage.
WITH g AS (
  SELECT l.product_id, count(*) AS lines, sum(l.sales) AS actual, sum(p.unit_price * l.quantity * (1 - l.discount) + l.ship_cost) AS expected_total
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  GROUP BY l.product_id
)
SELECT product_id, lines, CAST(actual AS DECIMAL(38,2)) AS actual, CAST(expected_total AS DECIMAL(38,7)) AS expected_total,
       CAST(actual - expected_total AS DECIMAL(38,7)) AS diff,
       CAST(CASE WHEN (expected_total) <> 0 THEN sign(CAST((actual - expected_total) * 10000000 AS HUGEINT)) * sign(CAST((expected_total) * 10000000 AS HUGEINT)) * ((20000 * abs(CAST((actual - expected_total) * 10000000 AS HUGEINT)) + abs(CAST((expected_total) * 10000000 AS HUGEINT))) // (2 * abs(CAST((expected_total) * 10000000 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS diff_pct
FROM g
