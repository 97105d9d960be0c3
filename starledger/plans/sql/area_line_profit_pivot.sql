-- Per listed area and year, Beans and Leaves profit side by side.
SELECT f.area_id, CAST(year(f.fact_date) AS INTEGER) AS fact_year,
       CAST(sum(CASE WHEN c.product_line = 'Beans' THEN f.profit END) AS DECIMAL(38,2)) AS beans_profit,
       CAST(sum(CASE WHEN c.product_line = 'Leaves' THEN f.profit END) AS DECIMAL(38,2)) AS leaves_profit
FROM coffee_facts f
JOIN area_codes a ON a.area_id = f.area_id
JOIN coffee_products c ON c.product_id = f.product_id
GROUP BY f.area_id, year(f.fact_date)
