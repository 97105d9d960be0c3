-- Unweighted mean over state names of their rounded margin percentages.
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
)
SELECT CAST(avg(margin_pct) AS DOUBLE) AS avg_margin_pct FROM ratios
