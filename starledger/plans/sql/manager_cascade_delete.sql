-- Rows before and after deleting managers of disallowed regions with their customers.
WITH deleted AS (
  SELECT region_id FROM managers
  WHERE region IS NOT NULL AND region NOT IN ('East', 'South', 'Central', 'West')
), blocked AS (
  SELECT count(*) > 0 AS blocked FROM order_lines
  WHERE customer_id IN (SELECT customer_id FROM customers
                        WHERE region_id IN (SELECT region_id FROM deleted))
), counts AS (
  SELECT 'managers' AS table_name, (SELECT count(*) FROM managers) AS rows_before,
         (SELECT count(*) FROM managers WHERE region_id IS NULL
            OR region_id NOT IN (SELECT region_id FROM deleted)) AS rows_kept
  UNION ALL
  SELECT 'customers', (SELECT count(*) FROM customers),
         (SELECT count(*) FROM customers WHERE region_id IS NULL
            OR region_id NOT IN (SELECT region_id FROM deleted))
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM order_lines)
)
SELECT table_name, rows_before,
       CASE WHEN b.blocked THEN rows_before ELSE rows_kept END AS rows_after, b.blocked
FROM counts, blocked b
