-- Per year, each area's sales against the mean area sales of its state that year.
WITH per_area AS (
  SELECT CAST(year(f.fact_date) AS INTEGER) AS fact_year, a.area_id, s.state_name,
         sum(f.sales) AS area_sales
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY year(f.fact_date), a.area_id, s.state_name
), means AS (
  SELECT fact_year, state_name, sum(area_sales) AS total, count(area_sales) AS areas,
         avg(area_sales) AS state_avg
  FROM per_area GROUP BY fact_year, state_name
)
SELECT p.fact_year, p.area_id, p.state_name, CAST(p.area_sales AS DECIMAL(38,2)) AS area_sales,
       CAST(m.state_avg AS DOUBLE) AS state_avg,
       CASE WHEN m.areas > 0 THEN p.area_sales * m.areas * 10 > 11 * m.total END AS above
FROM per_area p JOIN means m ON m.fact_year = p.fact_year AND m.state_name = p.state_name
