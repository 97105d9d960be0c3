-- Customer names in the top five by returned order lines, ties kept.
WITH g AS (
  SELECT c.customer_name, count(*) AS returned_lines
  FROM order_headers h
  JOIN order_lines l ON l.order_id = h.order_id
  JOIN customers c ON c.customer_id = l.customer_id
  WHERE h.status = 'Returned'
  GROUP BY c.customer_name
)
SELECT customer_name, returned_lines FROM g
QUALIFY rank() OVER (ORDER BY returned_lines DESC NULLS FIRST) <= 5
