-- Sales by region, manager and segment: one query for each level.
WITH j AS (
  SELECT m.region, m.manager, c.segment, c.customer_name, l.sales
  FROM order_lines l JOIN customers c USING (customer_id) JOIN managers m USING (region_id)
), found AS (
  SELECT 'segment' AS level, region, manager, segment, count(*) AS lines, sum(sales) AS sales, count(DISTINCT customer_name) AS buyers
  FROM j GROUP BY ALL
  UNION ALL
  SELECT 'manager', region, manager, NULL, count(*), sum(sales), count(DISTINCT customer_name) FROM j GROUP BY region, manager
  UNION ALL
  SELECT 'region', region, NULL, NULL, count(*), sum(sales), count(DISTINCT customer_name) FROM j GROUP BY region
  UNION ALL
  SELECT 'total', NULL, NULL, NULL, count(*), sum(sales), count(DISTINCT customer_name) FROM j
)
SELECT level, region, manager, segment, lines, CAST(sales AS DECIMAL(38,2)) AS sales, buyers FROM found
