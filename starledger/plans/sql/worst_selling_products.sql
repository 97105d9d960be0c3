-- Product names in the bottom five by total sales, ties kept.
WITH g AS (
  SELECT p.product_name, sum(l.sales) AS total_sales
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  
  GROUP BY p.product_name
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_sales ASC NULLS LAST) AS INTEGER) AS rank FROM g
)
SELECT rank, product_name, CAST(total_sales AS DECIMAL(38,2)) AS total_sales FROM r WHERE rank <= 5
