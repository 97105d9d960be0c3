-- Total sales on the lines of returned orders.
SELECT CAST(sum(l.sales) AS DECIMAL(38,2)) AS returned_sales
FROM order_headers h JOIN order_lines l ON l.order_id = h.order_id
WHERE h.status = 'Returned'
