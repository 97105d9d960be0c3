-- Per market, product names in the top three by 2012-2013 profit growth (NULL largest).
WITH g AS (
  SELECT s.market, c.product_name, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.profit END) - sum(CASE WHEN year(f.fact_date) = 2012 THEN f.profit END) AS profit_growth
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  GROUP BY s.market, c.product_name
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY market ORDER BY profit_growth DESC NULLS FIRST) AS INTEGER) AS rank
  FROM g
)
SELECT market, product_name, CAST(profit_growth AS DECIMAL(38,2)) AS profit_growth, rank FROM r WHERE rank <= 3
