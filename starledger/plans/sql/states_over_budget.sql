-- The five states beating budget on profit and sales, by widest profit excess.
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
)
SELECT state_name, CAST(profit_diff AS DECIMAL(38,2)) AS profit_diff, CAST(sales_diff AS DECIMAL(38,2)) AS sales_diff
FROM over_budget
