-- Customer names in the top ten by total sales, ties kept.
WITH g AS (
  SELECT c.customer_name, sum(l.sales) AS total_sales
  FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id
  GROUP BY c.customer_name
)
SELECT customer_name, CAST(total_sales AS DECIMAL(38,2)) AS total_sales FROM g
QUALIFY rank() OVER (ORDER BY total_sales DESC NULLS FIRST) <= 10
