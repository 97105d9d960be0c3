-- Within the five top-decline areas, products whose profit fell from 2012 to 2013.
WITH profits AS (
  SELECT a.area_id, s.state_name,
         sum(CASE WHEN year(f.fact_date) = 2012 THEN f.profit END) AS profit_y0,
         sum(CASE WHEN year(f.fact_date) = 2013 THEN f.profit END) AS profit_y1
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY a.area_id, s.state_name
), decline_areas AS (
  SELECT area_id, state_name, profit_y0, profit_y1, profit_y0 - profit_y1 AS decline
  FROM profits
  WHERE profit_y0 <> 0 AND profit_y1 IS NOT NULL AND profit_y1 <> profit_y0
  ORDER BY decline DESC, area_id
  LIMIT 5
), per_product AS (
  SELECT f.area_id, c.product_name, sum(CASE WHEN year(f.fact_date) = 2012 THEN f.profit END) AS p0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.profit END) AS p1
  FROM coffee_facts f JOIN coffee_products c ON c.product_id = f.product_id
  WHERE f.area_id IN (SELECT area_id FROM decline_areas)
  GROUP BY f.area_id, c.product_name
)
SELECT p.area_id, d.state_name, p.product_name, CAST(p.p0 - p.p1 AS DECIMAL(38,2)) AS decline
FROM per_product p JOIN decline_areas d ON d.area_id = p.area_id
WHERE p.p0 - p.p1 > 0
ORDER BY p.area_id, decline DESC
