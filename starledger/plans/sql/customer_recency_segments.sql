-- Per customer name: first and last order date, distinct orders, sales, days from the last
-- order to the latest order date of all lines, and a recency segment (90 and 365 days).
WITH g AS (
  SELECT c.customer_name, min(CAST(l.order_date AS DATE)) AS first_order,
         max(CAST(l.order_date AS DATE)) AS last_order,
         count(DISTINCT l.order_id) AS orders, sum(l.sales) AS sales
  FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id
  GROUP BY c.customer_name
), a AS (
  SELECT max(CAST(order_date AS DATE)) AS as_of FROM order_lines
)
SELECT customer_name, first_order, last_order, orders, CAST(sales AS DECIMAL(38,2)) AS sales,
       CAST(date_diff('day', last_order, as_of) AS INTEGER) AS days_since_last,
       CASE WHEN last_order IS NULL THEN 'unknown'
            WHEN date_diff('day', last_order, as_of) <= 90 THEN 'active'
            WHEN date_diff('day', last_order, as_of) <= 365 THEN 'lapsing'
            ELSE 'lapsed' END AS segment
FROM g, a
