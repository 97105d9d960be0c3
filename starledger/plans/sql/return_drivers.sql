WITH lines AS (
  SELECT row_number() OVER () AS line, l.*,
    EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id AND h.status = 'Returned') AS returned
  FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM order_headers)
), valued AS (
  SELECT line, returned, 'priority' AS attribute, priority AS value FROM lines
  UNION ALL SELECT line, returned, 'ship_mode', ship_mode FROM lines
  UNION SELECT line, returned, 'segment', segment FROM lines JOIN customers USING (customer_id)
  UNION SELECT line, returned, 'region', region FROM lines JOIN customers USING (customer_id) JOIN managers USING (region_id)
  UNION SELECT line, returned, 'category', category FROM lines JOIN products USING (product_id)
  UNION SELECT line, returned, 'subcategory', subcategory FROM lines JOIN products USING (product_id)
  UNION SELECT line, returned, 'container', container FROM lines JOIN products USING (product_id)
), counted AS (
  SELECT attribute, value, count(*) AS lines, count(*) FILTER (returned) AS returned_lines FROM valued GROUP BY 1, 2
)
SELECT *, (((returned_lines * 20000 + lines) // (2 * lines)) / 100.0)::DECIMAL(38,2) AS returned_pct FROM counted
