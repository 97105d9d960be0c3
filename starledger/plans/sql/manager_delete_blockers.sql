-- Order lines that forbid deleting the managers of disallowed regions.
WITH deleted AS (
  SELECT region_id FROM managers
  WHERE region IS NOT NULL AND region NOT IN ('East', 'South', 'Central', 'West')
), cascaded AS (
  SELECT DISTINCT customer_id, region_id FROM customers
  WHERE region_id IN (SELECT region_id FROM deleted)
)
SELECT l.order_id, l.customer_id, l.product_id, c.region_id, count(*) AS line_rows
FROM order_lines l JOIN cascaded c ON c.customer_id = l.customer_id
GROUP BY l.order_id, l.customer_id, l.product_id, c.region_id
