-- Areas beating their profit budget in every calendar year with facts.
WITH yearly AS (
  SELECT a.area_id, s.state_name, CAST(year(f.fact_date) AS INTEGER) AS fact_year,
         sum(f.profit) AS profit, sum(f.budget_profit) AS budget_profit
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY a.area_id, s.state_name, year(f.fact_date)
)
SELECT area_id, state_name, count(*) AS years, min(fact_year) AS first_year,
       max(fact_year) AS last_year
FROM yearly
GROUP BY area_id, state_name
HAVING count(*) FILTER (WHERE profit > budget_profit) = count(*)
