-- Sales growth per state, in total and over area months with facts in both years.
WITH f AS (
  SELECT area_id, month(fact_date) AS m, year(fact_date) AS y, sales FROM coffee_facts WHERE year(fact_date) IN (2012, 2013)
), j AS (
  SELECT s.state_name, f.*, EXISTS (SELECT 1 FROM f o WHERE o.area_id = f.area_id AND o.m = f.m AND o.y <> f.y) AS comparable
  FROM f JOIN area_codes a USING (area_id) JOIN states s USING (state_id)
), sums AS (
  SELECT state_name, sum(sales) FILTER (y = 2012) AS s0, sum(sales) FILTER (y = 2013) AS s1,
         count(DISTINCT (area_id, m)) FILTER (comparable) AS months,
         sum(sales) FILTER (comparable AND y = 2012) AS l0, sum(sales) FILTER (comparable AND y = 2013) AS l1
  FROM j GROUP BY state_name
), whole AS (
  SELECT *, CAST((s1 - s0) * 100 AS HUGEINT) AS n, CAST(s0 * 100 AS HUGEINT) AS d,
         CAST((l1 - l0) * 100 AS HUGEINT) AS ln, CAST(l0 * 100 AS HUGEINT) AS ld FROM sums
)
SELECT state_name, CAST(s0 AS DECIMAL(38,2)) AS sales_y0, CAST(s1 AS DECIMAL(38,2)) AS sales_y1,
       CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) END::DECIMAL(38,2) AS growth_pct,
       months AS comparable_months, CAST(l0 AS DECIMAL(38,2)) AS like_sales_y0, CAST(l1 AS DECIMAL(38,2)) AS like_sales_y1,
       CASE WHEN ld <> 0 THEN CAST(sign(ln) * sign(ld) * ((20000 * abs(ln) + abs(ld)) // (2 * abs(ld))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) END::DECIMAL(38,2) AS like_growth_pct
FROM whole
