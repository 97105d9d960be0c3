-- Product names whose all-year margin, rounded to 2 places, exceeds 15 percent.
WITH g AS (
  SELECT c.product_name, sum(f.sales) AS total_sales, sum(f.profit) AS profit
  FROM coffee_facts f JOIN coffee_products c ON c.product_id = f.product_id
  GROUP BY c.product_name
), r AS (
  SELECT product_name, total_sales, CAST(CASE WHEN (total_sales) <> 0 THEN sign(CAST((profit) * 100 AS HUGEINT)) * sign(CAST((total_sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((profit) * 100 AS HUGEINT)) + abs(CAST((total_sales) * 100 AS HUGEINT))) // (2 * abs(CAST((total_sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS margin_pct FROM g
)
SELECT product_name, CAST(total_sales AS DECIMAL(38,2)) AS total_sales, margin_pct
FROM r WHERE margin_pct > 15
ORDER BY total_sales DESC NULLS FIRST
