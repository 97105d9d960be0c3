-- The five areas with the largest drop in profit from 2012 to 2013.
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
)
SELECT area_id, state_name, CAST(profit_y0 AS DECIMAL(38,2)) AS profit_y0, CAST(profit_y1 AS DECIMAL(38,2)) AS profit_y1,
       CAST(decline AS DECIMAL(38,2)) AS decline
FROM decline_areas
