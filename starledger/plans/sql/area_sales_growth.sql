-- Percentage sales change 2012 to 2013 of every area with sales in both years.
WITH g AS (
  SELECT a.area_id, s.state_name, sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS s0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) AS s1
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY a.area_id, s.state_name
)
SELECT area_id, state_name, CAST(s0 AS DECIMAL(38,2)) AS sales_y0, CAST(s1 AS DECIMAL(38,2)) AS sales_y1,
       CAST(CASE WHEN (s0) <> 0 THEN sign(CAST((s1 - s0) * 100 AS HUGEINT)) * sign(CAST((s0) * 100 AS HUGEINT)) * ((20000 * abs(CAST((s1 - s0) * 100 AS HUGEINT)) + abs(CAST((s0) * 100 AS HUGEINT))) // (2 * abs(CAST((s0) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS change_pct
FROM g WHERE s0 IS NOT NULL AND s1 IS NOT NULL
ORDER BY change_pct DESC NULLS FIRST
