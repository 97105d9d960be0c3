-- Primary-key values of the four parent order tables that repeat or are NULL.
SELECT 'managers' AS table_name, region_id AS key_id, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS versions
FROM (SELECT *, count(*) AS n FROM managers GROUP BY ALL) AS c
GROUP BY region_id
HAVING sum(n) > 1 OR region_id IS NULL
UNION ALL
SELECT 'products' AS table_name, product_id AS key_id, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS versions
FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL) AS c
GROUP BY product_id
HAVING sum(n) > 1 OR product_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_id, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS versions
FROM (SELECT *, count(*) AS n FROM customers GROUP BY ALL) AS c
GROUP BY customer_id
HAVING sum(n) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS key_id, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS versions
FROM (SELECT *, count(*) AS n FROM order_headers GROUP BY ALL) AS c
GROUP BY order_id
HAVING sum(n) > 1 OR order_id IS NULL
