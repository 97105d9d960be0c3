-- Order-line keys that occur more than once or have a NULL part.
WITH copies AS (
  SELECT *, count(*) AS n FROM order_lines GROUP BY ALL
), keys AS (
  SELECT order_id, customer_id, product_id, sum(n) AS row_count, count(*) AS versions
  FROM copies GROUP BY order_id, customer_id, product_id
)
SELECT order_id, customer_id, product_id, CAST(row_count AS BIGINT) AS row_count, versions
FROM keys
WHERE row_count > 1 OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
