-- For every order year, product names in the top five by sales, ties kept.
WITH g AS (
  SELECT CAST(year(l.order_date) AS INTEGER) AS order_year, p.product_name, sum(l.sales) AS total_sales
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  
  GROUP BY year(l.order_date), p.product_name
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS rank FROM g
)
SELECT order_year, rank, product_name, CAST(total_sales AS DECIMAL(38,2)) AS total_sales FROM r WHERE rank <= 5
