-- Every coffee fact with its area's state and market and its product attributes.
SELECT f.area_id, a.state_id, s.state_name, s.market, f.product_id, c.product_name,
       c.product_type, c.product_line, f.fact_date, CAST(year(f.fact_date) AS INTEGER) AS fact_year,
       f.sales, f.profit, f.marketing_cost, f.budget_sales, f.budget_profit
FROM coffee_facts f
JOIN area_codes a ON a.area_id = f.area_id
JOIN states s ON s.state_id = a.state_id
JOIN coffee_products c ON c.product_id = f.product_id
