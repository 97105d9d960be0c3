-- Percentage of purchasing names that bought exactly three distinct categories.
WITH g AS (
  SELECT c.customer_name, count(DISTINCT p.category) AS categories
  FROM order_lines l
  JOIN customers c ON c.customer_id = l.customer_id
  JOIN products p ON p.product_id = l.product_id
  GROUP BY c.customer_name
), n AS (
  SELECT count(*) FILTER (WHERE categories = 3) AS all_buyers, count(*) AS buyers FROM g
)
SELECT CAST(CASE WHEN (buyers) <> 0 THEN sign(CAST((all_buyers) * 1 AS HUGEINT)) * sign(CAST((buyers) * 1 AS HUGEINT)) * ((20000 * abs(CAST((all_buyers) * 1 AS HUGEINT)) + abs(CAST((buyers) * 1 AS HUGEINT))) // (2 * abs(CAST((buyers) * 1 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS all_categories_pct FROM n
