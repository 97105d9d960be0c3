-- Mean, per state name, of its areas' total 2013 sales.
SELECT state_name, CAST(avg(area_sales) AS DOUBLE) AS state_avg
FROM (
  SELECT s.state_name, a.area_id, sum(f.sales) AS area_sales
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  WHERE year(f.fact_date) = 2013
  GROUP BY s.state_name, a.area_id
) AS per_area
GROUP BY state_name
