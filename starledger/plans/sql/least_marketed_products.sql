-- In the five highest-margin states, the three least-marketed product names, ties kept.
WITH sums AS (
  SELECT s.state_name, sum(f.sales) AS sales, sum(f.profit) AS profit,
         sum(f.marketing_cost) AS marketing_cost
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY s.state_name
), ratios AS (
  SELECT state_name, CAST(CASE WHEN (sales) <> 0 THEN sign(CAST((marketing_cost) * 100 AS HUGEINT)) * sign(CAST((sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((marketing_cost) * 100 AS HUGEINT)) + abs(CAST((sales) * 100 AS HUGEINT))) // (2 * abs(CAST((sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS marketing_pct,
         CAST(CASE WHEN (sales) <> 0 THEN sign(CAST((profit) * 100 AS HUGEINT)) * sign(CAST((sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((profit) * 100 AS HUGEINT)) + abs(CAST((sales) * 100 AS HUGEINT))) // (2 * abs(CAST((sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS margin_pct
  FROM sums
), top_states AS (
  SELECT state_name FROM ratios ORDER BY margin_pct DESC NULLS FIRST, state_name LIMIT 5
), g AS (
  SELECT s.state_name, c.product_name, sum(f.marketing_cost) AS marketing_cost
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  WHERE s.state_name IN (SELECT state_name FROM top_states)
  GROUP BY s.state_name, c.product_name
), r AS (
  SELECT *, rank() OVER (PARTITION BY state_name ORDER BY marketing_cost ASC NULLS LAST) AS rk FROM g
)
SELECT state_name, product_name, CAST(marketing_cost AS DECIMAL(38,2)) AS marketing_cost
FROM r WHERE rk <= 3 ORDER BY state_name, marketing_cost ASC NULLS LAST
