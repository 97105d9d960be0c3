-- Areas where 2012 Leaves profit exceeds twice Beans profit.
WITH g AS (
  SELECT f.area_id,
         sum(CASE WHEN c.product_line = 'Beans' THEN f.profit END) AS beans_profit,
         sum(CASE WHEN c.product_line = 'Leaves' THEN f.profit END) AS leaves_profit
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN coffee_products c ON c.product_id = f.product_id
  WHERE year(f.fact_date) = 2012
  GROUP BY f.area_id
)
SELECT area_id, CAST(beans_profit AS DECIMAL(38,2)) AS beans_profit, CAST(leaves_profit AS DECIMAL(38,2)) AS leaves_profit
FROM g WHERE leaves_profit > 2 * beans_profit
