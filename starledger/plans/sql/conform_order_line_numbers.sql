-- Order-line numbers rounded to their declared scale, NULL on overflow.
SELECT order_id, customer_id, product_id,
       CASE WHEN abs(round(discount, 2)) < 10 THEN CAST(round(discount, 2) AS DECIMAL(3,2)) END AS discount,
       CASE WHEN abs(round(ship_cost, 2)) < 1000 THEN CAST(round(ship_cost, 2) AS DECIMAL(5,2)) END AS ship_cost,
       CASE WHEN abs(round(sales, 2)) < 1000000 THEN CAST(round(sales, 2) AS DECIMAL(8,2)) END AS sales,
       quantity,
       coalesce(abs(round(discount, 2)) >= 10, FALSE)
         OR coalesce(abs(round(ship_cost, 2)) >= 1000, FALSE)
         OR coalesce(abs(round(sales, 2)) >= 1000000, FALSE) AS overflow
FROM order_lines
