-- Per arrival month: lines, lines arriving over 30 days after their order, their sales and share.
WITH x AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, sales,
         order_date IS NOT NULL
           AND date_diff('day', CAST(order_date AS DATE), CAST(loaded_at AS DATE)) > 30 AS late
  FROM order_lines
), g AS (
  SELECT arrival_month, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
         sum(CASE WHEN late THEN sales END) AS late_sales
  FROM x GROUP BY arrival_month
)
SELECT arrival_month, lines, late_lines, CAST(late_sales AS DECIMAL(38,2)) AS late_sales,
       CAST(CASE WHEN (lines) <> 0 THEN sign(CAST((late_lines) * 1 AS HUGEINT)) * sign(CAST((lines) * 1 AS HUGEINT)) * ((20000 * abs(CAST((late_lines) * 1 AS HUGEINT)) + abs(CAST((lines) * 1 AS HUGEINT))) // (2 * abs(CAST((lines) * 1 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS late_pct
FROM g
