-- Per ship mode: lines, dated lines, lines shipped before ordered, mean delay in days.
WITH g AS (
  SELECT ship_mode, count(*) AS lines,
         count(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) AS dated_lines,
         count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order,
         sum(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS delay_days
  FROM order_lines GROUP BY ship_mode
)
SELECT ship_mode, lines, dated_lines, shipped_before_order,
       CAST(CASE WHEN (dated_lines) <> 0 THEN sign(CAST((delay_days) * 1 AS HUGEINT)) * sign(CAST((dated_lines) * 1 AS HUGEINT)) * ((200 * abs(CAST((delay_days) * 1 AS HUGEINT)) + abs(CAST((dated_lines) * 1 AS HUGEINT))) // (2 * abs(CAST((dated_lines) * 1 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS avg_delay_days
FROM g
