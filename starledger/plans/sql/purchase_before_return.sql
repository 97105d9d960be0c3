-- Returned orders of a customer name with the name's latest purchase before each.
WITH purchases AS (
  SELECT c.customer_name, l.order_id, min(l.order_date) AS ordered_at,
         l.order_id IN (SELECT order_id FROM order_headers WHERE status = 'Returned') AS returned
  FROM order_lines l JOIN customers c USING (customer_id)
  WHERE l.order_date IS NOT NULL AND c.customer_name IS NOT NULL
  GROUP BY ALL
)
SELECT p.customer_name, p.order_id, p.ordered_at, q.order_id AS previous_order_id, q.ordered_at AS previous_ordered_at,
       CAST(p.ordered_at::DATE - q.ordered_at::DATE AS INTEGER) AS days_between, q.returned AS previous_returned
FROM purchases p LEFT JOIN purchases q ON q.customer_name = p.customer_name AND q.ordered_at < p.ordered_at
WHERE p.returned
QUALIFY row_number() OVER (PARTITION BY p.customer_name, p.order_id ORDER BY q.ordered_at DESC NULLS LAST, q.order_id) = 1
