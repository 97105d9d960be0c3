-- Sales growth of every product name within the top (market, type) pairs.
WITH g AS (
  SELECT s.market, c.product_type, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) - sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS sales_growth
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  GROUP BY s.market, c.product_type
), top_types AS (
  SELECT *, CAST(rank() OVER (PARTITION BY market ORDER BY sales_growth DESC NULLS FIRST) AS INTEGER) AS rank
  FROM g
  QUALIFY rank <= 2
), x AS (
  SELECT s.market, c.product_type, c.product_name,
         sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) - sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS sales_growth
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  JOIN top_types t ON t.market = s.market AND t.product_type = c.product_type
  GROUP BY s.market, c.product_type, c.product_name
)
SELECT market, product_type, product_name, CAST(sales_growth AS DECIMAL(38,2)) AS sales_growth
FROM x ORDER BY market, product_type, sales_growth DESC NULLS FIRST
