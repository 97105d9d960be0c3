-- Lines and sales ordered but not yet shipped at the end of every day, counted day by day.
WITH l AS (
  SELECT ship_mode, order_date::DATE AS ordered, ship_date::DATE AS shipped, coalesce(sales, 0) AS sales
  FROM order_lines WHERE order_date IS NOT NULL
), days AS (
  SELECT unnest(generate_series(min(ordered), greatest(max(ordered), max(shipped)), INTERVAL 1 DAY))::DATE AS day FROM l
), modes AS (SELECT DISTINCT ship_mode FROM l)
SELECT m.ship_mode, d.day, count(l.ordered) AS open_lines, CAST(coalesce(sum(l.sales), 0) AS DECIMAL(38,2)) AS open_sales
FROM modes m CROSS JOIN days d
LEFT JOIN l ON l.ship_mode IS NOT DISTINCT FROM m.ship_mode AND l.ordered <= d.day AND (l.shipped IS NULL OR l.shipped > d.day)
GROUP BY m.ship_mode, d.day
