-- Values outside the allowed lists of the six declared value checks.
SELECT 'managers' AS table_name, 'region' AS column_name, region AS value, count(*) AS row_count
FROM managers WHERE region IS NOT NULL AND region <> '' AND region NOT IN ('East', 'South', 'Central', 'West')
GROUP BY region
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, category AS value, count(*) AS row_count
FROM products WHERE category IS NOT NULL AND category <> '' AND category NOT IN ('Technology', 'Furniture', 'Office Supplies')
GROUP BY category
UNION ALL
SELECT 'products' AS table_name, 'container' AS column_name, container AS value, count(*) AS row_count
FROM products WHERE container IS NOT NULL AND container <> '' AND container NOT IN ('Jumbo Drum', 'Medium Box', 'Jumbo Box', 'Wrap Bag', 'Large Box', 'Small Box', 'Small Pack')
GROUP BY container
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, segment AS value, count(*) AS row_count
FROM customers WHERE segment IS NOT NULL AND segment <> '' AND segment NOT IN ('Home Office', 'Corporate', 'Small Business', 'Consumer')
GROUP BY segment
UNION ALL
SELECT 'order_lines' AS table_name, 'priority' AS column_name, priority AS value, count(*) AS row_count
FROM order_lines WHERE priority IS NOT NULL AND priority <> '' AND priority NOT IN ('Low', 'Medium', 'High', 'Critical', 'Not Specified')
GROUP BY priority
UNION ALL
SELECT 'order_lines' AS table_name, 'ship_mode' AS column_name, ship_mode AS value, count(*) AS row_count
FROM order_lines WHERE ship_mode IS NOT NULL AND ship_mode <> '' AND ship_mode NOT IN ('Regular Air', 'Delivery Truck', 'Express Air')
GROUP BY ship_mode
