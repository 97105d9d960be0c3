-- Areas of the over-budget states beating budget by over 20% (profit) and 15% (sales).
WITH over_budget AS (
  SELECT s.state_name,
         sum(f.profit) - sum(f.budget_profit) AS profit_diff,
         sum(f.sales) - sum(f.budget_sales) AS sales_diff
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY s.state_name
  HAVING sum(f.profit) - sum(f.budget_profit) > 0 AND sum(f.sales) - sum(f.budget_sales) > 0
  ORDER BY profit_diff DESC, state_name
  LIMIT 5
), g AS (
  SELECT s.state_name, a.area_id,
         sum(f.budget_profit) AS bp, sum(f.profit) - sum(f.budget_profit) AS pd,
         sum(f.budget_sales) AS bs, sum(f.sales) - sum(f.budget_sales) AS sd
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  WHERE s.state_name IN (SELECT state_name FROM over_budget)
  GROUP BY s.state_name, a.area_id
)
SELECT state_name, area_id, CAST(bp AS DECIMAL(38,2)) AS budget_profit, CAST(pd AS DECIMAL(38,2)) AS profit_diff,
       CAST(bs AS DECIMAL(38,2)) AS budget_sales, CAST(sd AS DECIMAL(38,2)) AS sales_diff,
       CAST(CASE WHEN (bp) <> 0 THEN sign(CAST((pd) * 100 AS HUGEINT)) * sign(CAST((bp) * 100 AS HUGEINT)) * ((20000 * abs(CAST((pd) * 100 AS HUGEINT)) + abs(CAST((bp) * 100 AS HUGEINT))) // (2 * abs(CAST((bp) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS profit_diff_pct, CAST(CASE WHEN (bs) <> 0 THEN sign(CAST((sd) * 100 AS HUGEINT)) * sign(CAST((bs) * 100 AS HUGEINT)) * ((20000 * abs(CAST((sd) * 100 AS HUGEINT)) + abs(CAST((bs) * 100 AS HUGEINT))) // (2 * abs(CAST((bs) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS sales_diff_pct
FROM g
WHERE ((bp > 0 AND pd * 100 > 20 * bp) OR (bp < 0 AND pd * 100 < 20 * bp))
  AND ((bs > 0 AND sd * 100 > 15 * bs) OR (bs < 0 AND sd * 100 < 15 * bs))
ORDER BY state_name
