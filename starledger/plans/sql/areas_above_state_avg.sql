-- Areas whose all-year sales exceed 1.1 times their state's mean 2013 area sales.
WITH per_area_2013 AS (
  SELECT s.state_name, a.area_id, sum(f.sales) AS area_sales
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  WHERE year(f.fact_date) = 2013
  GROUP BY s.state_name, a.area_id
), means AS (
  SELECT state_name, sum(area_sales) AS total, count(area_sales) AS areas
  FROM per_area_2013 GROUP BY state_name
), per_area AS (
  SELECT a.area_id, s.state_name, sum(f.sales) AS area_sales
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY a.area_id, s.state_name
)
SELECT p.area_id, p.state_name,
       CAST(CASE WHEN (m.areas) <> 0 THEN sign(CAST((m.total) * 100 AS HUGEINT)) * sign(CAST((m.areas) * 100 AS HUGEINT)) * ((200 * abs(CAST((m.total) * 100 AS HUGEINT)) + abs(CAST((m.areas) * 100 AS HUGEINT))) // (2 * abs(CAST((m.areas) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS state_avg,
       CAST(p.area_sales AS DECIMAL(38,2)) AS area_sales
FROM per_area p JOIN means m ON m.state_name = p.state_name
WHERE m.areas > 0 AND p.area_sales * m.areas * 10 > 11 * m.total
ORDER BY p.state_name
