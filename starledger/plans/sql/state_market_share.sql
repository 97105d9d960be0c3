-- Per market and year, each state name's share of the market's sales, ranked within it.
WITH per_state AS (
  SELECT s.market, CAST(year(f.fact_date) AS INTEGER) AS fact_year, s.state_name,
         sum(f.sales) AS state_sales
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  GROUP BY s.market, year(f.fact_date), s.state_name
), totals AS (
  SELECT market, fact_year, sum(state_sales) AS market_sales FROM per_state GROUP BY ALL
)
SELECT p.market, p.fact_year, p.state_name, CAST(p.state_sales AS DECIMAL(38,2)) AS state_sales,
       CAST(t.market_sales AS DECIMAL(38,2)) AS market_sales,
       CAST(CASE WHEN (t.market_sales) <> 0 THEN sign(CAST((p.state_sales) * 100 AS HUGEINT)) * sign(CAST((t.market_sales) * 100 AS HUGEINT)) * ((20000 * abs(CAST((p.state_sales) * 100 AS HUGEINT)) + abs(CAST((t.market_sales) * 100 AS HUGEINT))) // (2 * abs(CAST((t.market_sales) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS share_pct,
       CAST(rank() OVER (PARTITION BY p.market, p.fact_year ORDER BY p.state_sales DESC NULLS FIRST) AS INTEGER) AS rank
FROM per_state p JOIN totals t ON t.market IS NOT DISTINCT FROM p.market AND t.fact_year = p.fact_year
