-- Foreign-key values of the order tables that have no parent row.
SELECT 'customers' AS child_table, 'region_id' AS child_column, c.region_id AS missing_id,
       count(*) AS row_count
FROM customers c
WHERE c.region_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM managers p WHERE p.region_id = c.region_id)
GROUP BY c.region_id
UNION ALL
SELECT 'order_lines' AS child_table, 'order_id' AS child_column, c.order_id AS missing_id,
       count(*) AS row_count
FROM order_lines c
WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)
GROUP BY c.order_id
UNION ALL
SELECT 'order_lines' AS child_table, 'customer_id' AS child_column, c.customer_id AS missing_id,
       count(*) AS row_count
FROM order_lines c
WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
GROUP BY c.customer_id
UNION ALL
SELECT 'order_lines' AS child_table, 'product_id' AS child_column, c.product_id AS missing_id,
       count(*) AS row_count
FROM order_lines c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
