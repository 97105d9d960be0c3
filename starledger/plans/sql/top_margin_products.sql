-- Product names in the top ten by the exact sum of sales times margin, ties kept.
WITH g AS (
  SELECT p.product_name, sum(l.sales * p.margin) AS total_margin
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  GROUP BY p.product_name
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_margin DESC NULLS FIRST) AS INTEGER) AS rank FROM g
)
SELECT rank, product_name, CAST(total_margin AS DECIMAL(38,5)) AS total_margin FROM r WHERE rank <= 10
