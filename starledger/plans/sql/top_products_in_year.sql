-- Product names in the top five by sales on lines ordered in 2011, ties kept.
WITH g AS (
  SELECT p.product_name, sum(l.sales) AS total_sales
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE year(l.order_date) = 2011
  GROUP BY p.product_name
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS rank FROM g
)
SELECT rank, product_name, CAST(total_sales AS DECIMAL(38,2)) AS total_sales FROM r WHERE rank <= 5
