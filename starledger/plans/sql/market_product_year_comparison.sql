-- Per market, product type and name: 2012 and 2013 sales and profit with growth.
WITH g AS (
  SELECT s.market, c.product_type, c.product_name,
         sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS s0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) AS s1,
         sum(CASE WHEN year(f.fact_date) = 2012 THEN f.profit END) AS p0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.profit END) AS p1
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  GROUP BY s.market, c.product_type, c.product_name
)
SELECT market, product_type, product_name, CAST(s0 AS DECIMAL(38,2)) AS sales_y0, CAST(s1 AS DECIMAL(38,2)) AS sales_y1,
       CAST(s1 - s0 AS DECIMAL(38,2)) AS sales_growth, CAST(p0 AS DECIMAL(38,2)) AS profit_y0, CAST(p1 AS DECIMAL(38,2)) AS profit_y1,
       CAST(p1 - p0 AS DECIMAL(38,2)) AS profit_growth
FROM g
