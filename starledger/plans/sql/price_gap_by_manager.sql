-- Per region and manager: mean actual and expected price and their percentage gap.
WITH x AS (
  SELECT m.region, m.manager, l.sales AS actual, p.unit_price * l.quantity * (1 - l.discount) + l.ship_cost AS expected
  FROM order_lines l
  JOIN products p ON p.product_id = l.product_id
  JOIN customers c ON c.customer_id = l.customer_id
  JOIN managers m ON m.region_id = c.region_id
), g AS (
  SELECT region, manager, sum(actual) AS s_a, count(actual) AS n_a,
         sum(expected) AS s_e, count(expected) AS n_e
  FROM x GROUP BY region, manager
)
SELECT region, manager,
       CAST(CASE WHEN (n_a) <> 0 THEN sign(CAST((s_a) * 100 AS HUGEINT)) * sign(CAST((n_a) * 100 AS HUGEINT)) * ((200 * abs(CAST((s_a) * 100 AS HUGEINT)) + abs(CAST((n_a) * 100 AS HUGEINT))) // (2 * abs(CAST((n_a) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS avg_actual,
       CAST(CASE WHEN (n_e) <> 0 THEN sign(CAST((s_e) * 10000000 AS HUGEINT)) * sign(CAST((n_e) * 10000000 AS HUGEINT)) * ((200 * abs(CAST((s_e) * 10000000 AS HUGEINT)) + abs(CAST((n_e) * 10000000 AS HUGEINT))) // (2 * abs(CAST((n_e) * 10000000 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS avg_expected,
       CASE WHEN n_a > 0 AND n_e > 0 THEN CAST(CASE WHEN (n_a * s_e) <> 0 THEN sign(CAST((s_a * n_e - s_e * n_a) * 10000000 AS HUGEINT)) * sign(CAST((n_a * s_e) * 10000000 AS HUGEINT)) * ((20000 * abs(CAST((s_a * n_e - s_e * n_a) * 10000000 AS HUGEINT)) + abs(CAST((n_a * s_e) * 10000000 AS HUGEINT))) // (2 * abs(CAST((n_a * s_e) * 10000000 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) END AS diff_pct
FROM g ORDER BY diff_pct ASC NULLS LAST
