-- Per market and calendar year, actual against budget for sales and profit.
WITH g AS (
  SELECT s.market, CAST(year(f.fact_date) AS INTEGER) AS fact_year, sum(f.sales) AS sales,
         sum(f.budget_sales) AS budget_sales, sum(f.profit) AS profit,
         sum(f.budget_profit) AS budget_profit
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY s.market, year(f.fact_date)
)
SELECT market, fact_year, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(budget_sales AS DECIMAL(38,2)) AS budget_sales,
       CAST(profit AS DECIMAL(38,2)) AS profit, CAST(budget_profit AS DECIMAL(38,2)) AS budget_profit,
       CAST(CASE WHEN (budget_sales) <> 0 THEN sign(CAST((sales - budget_sales) * 100 AS HUGEINT)) * sign(CAST((budget_sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((sales - budget_sales) * 100 AS HUGEINT)) + abs(CAST((budget_sales) * 100 AS HUGEINT))) // (2 * abs(CAST((budget_sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS sales_diff_pct,
       CAST(CASE WHEN (budget_profit) <> 0 THEN sign(CAST((profit - budget_profit) * 100 AS HUGEINT)) * sign(CAST((budget_profit) * 100 AS HUGEINT)) * ((20000 * abs(CAST((profit - budget_profit) * 100 AS HUGEINT)) + abs(CAST((budget_profit) * 100 AS HUGEINT))) // (2 * abs(CAST((budget_profit) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS profit_diff_pct
FROM g
