-- Every coffee fact as given, with its calendar year.
SELECT area_id, product_id, fact_date, CAST(year(fact_date) AS INTEGER) AS fact_year, sales, profit,
       marketing_cost, budget_sales, budget_profit
FROM coffee_facts
