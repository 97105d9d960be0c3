-- String values longer than their declared limit in UTF-8 bytes.
SELECT 'managers' AS table_name, 'region' AS column_name, region AS value,
       CAST(strlen(region) AS INTEGER) AS byte_length, 10 AS byte_limit, count(*) AS row_count
FROM managers WHERE strlen(region) > 10
GROUP BY region
UNION ALL
SELECT 'managers' AS table_name, 'manager' AS column_name, manager AS value,
       CAST(strlen(manager) AS INTEGER) AS byte_length, 10 AS byte_limit, count(*) AS row_count
FROM managers WHERE strlen(manager) > 10
GROUP BY manager
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, product_name AS value,
       CAST(strlen(product_name) AS INTEGER) AS byte_length, 100 AS byte_limit, count(*) AS row_count
FROM products WHERE strlen(product_name) > 100
GROUP BY product_name
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, category AS value,
       CAST(strlen(category) AS INTEGER) AS byte_length, 30 AS byte_limit, count(*) AS row_count
FROM products WHERE strlen(category) > 30
GROUP BY category
UNION ALL
SELECT 'products' AS table_name, 'subcategory' AS column_name, subcategory AS value,
       CAST(strlen(subcategory) AS INTEGER) AS byte_length, 30 AS byte_limit, count(*) AS row_count
FROM products WHERE strlen(subcategory) > 30
GROUP BY subcategory
UNION ALL
SELECT 'products' AS table_name, 'container' AS column_name, container AS value,
       CAST(strlen(container) AS INTEGER) AS byte_length, 20 AS byte_limit, count(*) AS row_count
FROM products WHERE strlen(container) > 20
GROUP BY container
UNION ALL
SELECT 'order_headers' AS table_name, 'status' AS column_name, status AS value,
       CAST(strlen(status) AS INTEGER) AS byte_length, 10 AS byte_limit, count(*) AS row_count
FROM order_headers WHERE strlen(status) > 10
GROUP BY status
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, customer_name AS value,
       CAST(strlen(customer_name) AS INTEGER) AS byte_length, 35 AS byte_limit, count(*) AS row_count
FROM customers WHERE strlen(customer_name) > 35
GROUP BY customer_name
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, state AS value,
       CAST(strlen(state) AS INTEGER) AS byte_length, 20 AS byte_limit, count(*) AS row_count
FROM customers WHERE strlen(state) > 20
GROUP BY state
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, city AS value,
       CAST(strlen(city) AS INTEGER) AS byte_length, 20 AS byte_limit, count(*) AS row_count
FROM customers WHERE strlen(city) > 20
GROUP BY city
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, segment AS value,
       CAST(strlen(segment) AS INTEGER) AS byte_length, 15 AS byte_limit, count(*) AS row_count
FROM customers WHERE strlen(segment) > 15
GROUP BY segment
UNION ALL
SELECT 'order_lines' AS table_name, 'priority' AS column_name, priority AS value,
       CAST(strlen(priority) AS INTEGER) AS byte_length, 15 AS byte_limit, count(*) AS row_count
FROM order_lines WHERE strlen(priority) > 15
GROUP BY priority
UNION ALL
SELECT 'order_lines' AS table_name, 'ship_mode' AS column_name, ship_mode AS value,
       CAST(strlen(ship_mode) AS INTEGER) AS byte_length, 15 AS byte_limit, count(*) AS row_count
FROM order_lines WHERE strlen(ship_mode) > 15
GROUP BY ship_mode
