-- Per state name: all-year actuals, budget variances, margin and marketing percentages.
WITH g AS (
  SELECT s.state_name, sum(f.sales) AS sales, sum(f.profit) AS profit,
         sum(f.marketing_cost) AS marketing_cost, sum(f.budget_sales) AS budget_sales,
         sum(f.budget_profit) AS budget_profit
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY s.state_name
)
SELECT state_name, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(profit AS DECIMAL(38,2)) AS profit,
       CAST(marketing_cost AS DECIMAL(38,2)) AS marketing_cost, CAST(budget_sales AS DECIMAL(38,2)) AS budget_sales,
       CAST(budget_profit AS DECIMAL(38,2)) AS budget_profit, CAST(profit - budget_profit AS DECIMAL(38,2)) AS profit_diff,
       CAST(sales - budget_sales AS DECIMAL(38,2)) AS sales_diff, CAST(CASE WHEN (sales) <> 0 THEN sign(CAST((profit) * 100 AS HUGEINT)) * sign(CAST((sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((profit) * 100 AS HUGEINT)) + abs(CAST((sales) * 100 AS HUGEINT))) // (2 * abs(CAST((sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS margin_pct,
       CAST(CASE WHEN (sales) <> 0 THEN sign(CAST((marketing_cost) * 100 AS HUGEINT)) * sign(CAST((sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((marketing_cost) * 100 AS HUGEINT)) + abs(CAST((sales) * 100 AS HUGEINT))) // (2 * abs(CAST((sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS marketing_pct
FROM g
