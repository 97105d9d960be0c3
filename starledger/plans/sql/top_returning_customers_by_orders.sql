-- Customer names in the top five by distinct returned orders, ties kept.
WITH g AS (
  SELECT c.customer_name, count(DISTINCT l.order_id) AS returned_orders
  FROM order_headers h
  JOIN order_lines l ON l.order_id = h.order_id
  JOIN customers c ON c.customer_id = l.customer_id
  WHERE h.status = 'Returned'
  GROUP BY c.customer_name
)
SELECT customer_name, returned_orders FROM g
QUALIFY rank() OVER (ORDER BY returned_orders DESC NULLS FIRST) <= 5
