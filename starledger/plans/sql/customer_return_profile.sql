-- Per customer name: lines and sales in total and on returned orders.
WITH totals AS (
  SELECT c.customer_name, count(*) AS lines, sum(l.sales) AS total_sales
  FROM order_lines l JOIN customers c ON c.customer_id = l.customer_id
  GROUP BY c.customer_name
), returned AS (
  SELECT c.customer_name, count(*) AS returned_lines, sum(l.sales) AS returned_sales
  FROM order_lines l
  JOIN customers c ON c.customer_id = l.customer_id
  JOIN order_headers h ON h.order_id = l.order_id
  WHERE h.status = 'Returned'
  GROUP BY c.customer_name
)
SELECT t.customer_name, t.lines, CAST(t.total_sales AS DECIMAL(38,2)) AS total_sales,
       coalesce(r.returned_lines, 0) AS returned_lines, CAST(r.returned_sales AS DECIMAL(38,2)) AS returned_sales,
       CAST(CASE WHEN (t.total_sales) <> 0 THEN sign(CAST((r.returned_sales) * 100 AS HUGEINT)) * sign(CAST((t.total_sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((r.returned_sales) * 100 AS HUGEINT)) + abs(CAST((t.total_sales) * 100 AS HUGEINT))) // (2 * abs(CAST((t.total_sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS returned_pct
FROM totals t LEFT JOIN returned r ON r.customer_name IS NOT DISTINCT FROM t.customer_name
