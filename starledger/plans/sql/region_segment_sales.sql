-- Per region, manager and customer segment: line count and sales.
SELECT m.region, m.manager, c.segment, count(*) AS lines, CAST(sum(l.sales) AS DECIMAL(38,2)) AS sales
FROM order_lines l
JOIN customers c ON c.customer_id = l.customer_id
JOIN managers m ON m.region_id = c.region_id
GROUP BY m.region, m.manager, c.segment
