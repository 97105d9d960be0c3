-- Order lines accepted by a load in daily arrival batches: per key, the row of the earliest day
-- on which its valid rows are all identical.
WITH managers_0 AS (SELECT region_id, nullif(region, '') AS region, nullif(manager, '') AS manager FROM managers),
managers_keys AS (SELECT region_id, count(*) AS n FROM managers_0 GROUP BY region_id),
managers_judged AS (
  SELECT t.*, list_filter([
      CASE WHEN t.region_id IS NULL OR k.n > 1 THEN 'key' END,
      CASE WHEN t.region IS NOT NULL AND t.region NOT IN ('East', 'South', 'Central', 'West') THEN 'domain_region' END,
      CASE WHEN strlen(t.region) > 10 THEN 'length_region' END,
      CASE WHEN strlen(t.manager) > 10 THEN 'length_manager' END], lambda x: x IS NOT NULL) AS rules
  FROM managers_0 t LEFT JOIN managers_keys k ON k.region_id = t.region_id
),
managers_ok AS (SELECT * FROM managers_judged WHERE len(rules) = 0),
products_0 AS (SELECT product_id, unit_price, margin, nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(container, '') AS container FROM products),
products_keys AS (SELECT product_id, count(*) AS n FROM products_0 GROUP BY product_id),
products_judged AS (
  SELECT t.*, list_filter([
      CASE WHEN t.product_id IS NULL OR k.n > 1 THEN 'key' END,
      CASE WHEN t.category IS NOT NULL AND t.category NOT IN ('Technology', 'Furniture', 'Office Supplies') THEN 'domain_category' END,
      CASE WHEN t.container IS NOT NULL AND t.container NOT IN ('Jumbo Drum', 'Medium Box', 'Jumbo Box', 'Wrap Bag', 'Large Box', 'Small Box', 'Small Pack') THEN 'domain_container' END,
      CASE WHEN strlen(t.product_name) > 100 THEN 'length_product_name' END,
      CASE WHEN strlen(t.category) > 30 THEN 'length_category' END,
      CASE WHEN strlen(t.subcategory) > 30 THEN 'length_subcategory' END,
      CASE WHEN strlen(t.container) > 20 THEN 'length_container' END,
      CASE WHEN abs(round(t.unit_price, 2)) >= 100000 THEN 'precision_unit_price' END,
      CASE WHEN abs(round(t.margin, 3)) >= 100 THEN 'precision_margin' END], lambda x: x IS NOT NULL) AS rules
  FROM products_0 t LEFT JOIN products_keys k ON k.product_id = t.product_id
),
products_ok AS (SELECT * FROM products_judged WHERE len(rules) = 0),
order_headers_0 AS (SELECT order_id, nullif(status, '') AS status FROM order_headers),
order_headers_keys AS (SELECT order_id, count(*) AS n FROM order_headers_0 GROUP BY order_id),
order_headers_judged AS (
  SELECT t.*, list_filter([
      CASE WHEN t.order_id IS NULL OR k.n > 1 THEN 'key' END,
      CASE WHEN strlen(t.status) > 10 THEN 'length_status' END], lambda x: x IS NOT NULL) AS rules
  FROM order_headers_0 t LEFT JOIN order_headers_keys k ON k.order_id = t.order_id
),
order_headers_ok AS (SELECT * FROM order_headers_judged WHERE len(rules) = 0),
customers_0 AS (SELECT customer_id, region_id, zip, nullif(customer_name, '') AS customer_name, nullif(state, '') AS state, nullif(city, '') AS city, nullif(segment, '') AS segment FROM customers),
customers_keys AS (SELECT customer_id, count(*) AS n FROM customers_0 GROUP BY customer_id),
customers_judged AS (
  SELECT t.*, list_filter([
      CASE WHEN t.customer_id IS NULL OR k.n > 1 THEN 'key' END,
      CASE WHEN t.region_id IS NOT NULL AND t.region_id NOT IN (SELECT region_id FROM managers_ok) THEN 'orphan_region_id' END,
      CASE WHEN t.segment IS NOT NULL AND t.segment NOT IN ('Home Office', 'Corporate', 'Small Business', 'Consumer') THEN 'domain_segment' END,
      CASE WHEN strlen(t.customer_name) > 35 THEN 'length_customer_name' END,
      CASE WHEN strlen(t.state) > 20 THEN 'length_state' END,
      CASE WHEN strlen(t.city) > 20 THEN 'length_city' END,
      CASE WHEN strlen(t.segment) > 15 THEN 'length_segment' END,
      CASE WHEN abs(round(t.region_id, 0)) >= 10 THEN 'precision_region_id' END,
      CASE WHEN abs(round(t.zip, 0)) >= 100000 THEN 'precision_zip' END], lambda x: x IS NOT NULL) AS rules
  FROM customers_0 t LEFT JOIN customers_keys k ON k.customer_id = t.customer_id
),
customers_ok AS (SELECT * FROM customers_judged WHERE len(rules) = 0),
order_lines_0 AS (SELECT order_id, customer_id, product_id, discount, order_date, ship_date, ship_cost, quantity, sales, loaded_at, nullif(priority, '') AS priority, nullif(ship_mode, '') AS ship_mode FROM order_lines),
valid AS (
  SELECT * EXCLUDE (rules), CAST(loaded_at AS DATE) AS day
  FROM (SELECT t.*, list_filter([
      CASE WHEN t.order_id IS NOT NULL AND t.order_id NOT IN (SELECT order_id FROM order_headers_ok) THEN 'orphan_order_id' END,
      CASE WHEN t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM customers_ok) THEN 'orphan_customer_id' END,
      CASE WHEN t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM products_ok) THEN 'orphan_product_id' END,
      CASE WHEN t.priority IS NOT NULL AND t.priority NOT IN ('Low', 'Medium', 'High', 'Critical', 'Not Specified') THEN 'domain_priority' END,
      CASE WHEN t.ship_mode IS NOT NULL AND t.ship_mode NOT IN ('Regular Air', 'Delivery Truck', 'Express Air') THEN 'domain_ship_mode' END,
      CASE WHEN strlen(t.priority) > 15 THEN 'length_priority' END,
      CASE WHEN strlen(t.ship_mode) > 15 THEN 'length_ship_mode' END,
      CASE WHEN abs(round(t.discount, 2)) >= 10 THEN 'precision_discount' END,
      CASE WHEN abs(round(t.ship_cost, 2)) >= 1000 THEN 'precision_ship_cost' END,
      CASE WHEN abs(round(t.sales, 2)) >= 1000000 THEN 'precision_sales' END], lambda x: x IS NOT NULL) AS rules FROM order_lines_0 t)
  WHERE len(rules) = 0
),
distinct_rows AS (SELECT DISTINCT * FROM valid),
per_day AS (SELECT order_id, customer_id, product_id, day, count(*) AS versions FROM distinct_rows GROUP BY ALL),
winner AS (SELECT order_id, customer_id, product_id, min(day) AS win_day FROM per_day WHERE versions = 1 GROUP BY ALL)
SELECT d.order_id, d.customer_id, d.product_id, d.priority,
       CAST(round(d.discount, 2) AS DECIMAL(3,2)) AS discount, d.ship_mode, d.order_date, d.ship_date,
       CAST(round(d.ship_cost, 2) AS DECIMAL(5,2)) AS ship_cost, d.quantity,
       CAST(round(d.sales, 2) AS DECIMAL(8,2)) AS sales, d.loaded_at
FROM distinct_rows d
JOIN winner w ON w.order_id = d.order_id AND w.customer_id = d.customer_id
 AND w.product_id = d.product_id AND w.win_day = d.day
