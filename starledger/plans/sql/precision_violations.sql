-- Numbers that do not fit their declared precision and scale.
SELECT 'products' AS table_name, 'unit_price' AS column_name, CAST(unit_price AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM products WHERE abs(round(unit_price, 2)) >= 100000
GROUP BY unit_price
UNION ALL
SELECT 'products' AS table_name, 'margin' AS column_name, CAST(margin AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM products WHERE abs(round(margin, 3)) >= 100
GROUP BY margin
UNION ALL
SELECT 'customers' AS table_name, 'region_id' AS column_name, CAST(region_id AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM customers WHERE abs(round(region_id, 0)) >= 10
GROUP BY region_id
UNION ALL
SELECT 'customers' AS table_name, 'zip' AS column_name, CAST(zip AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM customers WHERE abs(round(zip, 0)) >= 100000
GROUP BY zip
UNION ALL
SELECT 'order_lines' AS table_name, 'discount' AS column_name, CAST(discount AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM order_lines WHERE abs(round(discount, 2)) >= 10
GROUP BY discount
UNION ALL
SELECT 'order_lines' AS table_name, 'ship_cost' AS column_name, CAST(ship_cost AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM order_lines WHERE abs(round(ship_cost, 2)) >= 1000
GROUP BY ship_cost
UNION ALL
SELECT 'order_lines' AS table_name, 'sales' AS column_name, CAST(sales AS DECIMAL(38,3)) AS value,
       count(*) AS row_count
FROM order_lines WHERE abs(round(sales, 2)) >= 1000000
GROUP BY sales
