-- Per area: 2012 and 2013 sales and profit side by side with percentage changes.
WITH g AS (
  SELECT a.area_id, s.state_name, sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS s0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) AS s1,
         sum(CASE WHEN year(f.fact_date) = 2012 THEN f.profit END) AS p0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.profit END) AS p1
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY a.area_id, s.state_name
)
SELECT area_id, state_name, CAST(s0 AS DECIMAL(38,2)) AS sales_y0, CAST(s1 AS DECIMAL(38,2)) AS sales_y1,
       CAST(p0 AS DECIMAL(38,2)) AS profit_y0, CAST(p1 AS DECIMAL(38,2)) AS profit_y1,
       CAST(CASE WHEN (s0) <> 0 THEN sign(CAST((s1 - s0) * 100 AS HUGEINT)) * sign(CAST((s0) * 100 AS HUGEINT)) * ((20000 * abs(CAST((s1 - s0) * 100 AS HUGEINT)) + abs(CAST((s0) * 100 AS HUGEINT))) // (2 * abs(CAST((s0) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS sales_change_pct, CAST(CASE WHEN (abs(p0)) <> 0 THEN sign(CAST((p1 - p0) * 100 AS HUGEINT)) * sign(CAST((abs(p0)) * 100 AS HUGEINT)) * ((20000 * abs(CAST((p1 - p0) * 100 AS HUGEINT)) + abs(CAST((abs(p0)) * 100 AS HUGEINT))) // (2 * abs(CAST((abs(p0)) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS profit_change_pct
FROM g
