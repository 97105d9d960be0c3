-- Per state name, Beans and Leaves shares of 2012 and 2013 sales and the Beans share shift.
WITH g AS (
  SELECT s.state_name, sum(CASE WHEN c.product_line = 'Beans' AND year(f.fact_date) = 2012 THEN f.sales END) AS b0, sum(CASE WHEN c.product_line = 'Beans' AND year(f.fact_date) = 2013 THEN f.sales END) AS b1,
         sum(CASE WHEN c.product_line = 'Leaves' AND year(f.fact_date) = 2012 THEN f.sales END) AS l0, sum(CASE WHEN c.product_line = 'Leaves' AND year(f.fact_date) = 2013 THEN f.sales END) AS l1,
         sum(CASE WHEN year(f.fact_date) = 2012 THEN f.sales END) AS t0, sum(CASE WHEN year(f.fact_date) = 2013 THEN f.sales END) AS t1
  FROM coffee_facts f
  JOIN area_codes a ON a.area_id = f.area_id
  JOIN states s ON s.state_id = a.state_id
  JOIN coffee_products c ON c.product_id = f.product_id
  WHERE year(f.fact_date) IN (2012, 2013)
  GROUP BY s.state_name
), shares AS (
  SELECT state_name, CAST(CASE WHEN (t0) <> 0 THEN sign(CAST((b0) * 100 AS HUGEINT)) * sign(CAST((t0) * 100 AS HUGEINT)) * ((20000 * abs(CAST((b0) * 100 AS HUGEINT)) + abs(CAST((t0) * 100 AS HUGEINT))) // (2 * abs(CAST((t0) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS beans_share_y0, CAST(CASE WHEN (t1) <> 0 THEN sign(CAST((b1) * 100 AS HUGEINT)) * sign(CAST((t1) * 100 AS HUGEINT)) * ((20000 * abs(CAST((b1) * 100 AS HUGEINT)) + abs(CAST((t1) * 100 AS HUGEINT))) // (2 * abs(CAST((t1) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS beans_share_y1,
         CAST(CASE WHEN (t0) <> 0 THEN sign(CAST((l0) * 100 AS HUGEINT)) * sign(CAST((t0) * 100 AS HUGEINT)) * ((20000 * abs(CAST((l0) * 100 AS HUGEINT)) + abs(CAST((t0) * 100 AS HUGEINT))) // (2 * abs(CAST((t0) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS leaves_share_y0, CAST(CASE WHEN (t1) <> 0 THEN sign(CAST((l1) * 100 AS HUGEINT)) * sign(CAST((t1) * 100 AS HUGEINT)) * ((20000 * abs(CAST((l1) * 100 AS HUGEINT)) + abs(CAST((t1) * 100 AS HUGEINT))) // (2 * abs(CAST((t1) * 100 AS HUGEINT)))) END / 100.0 AS DECIMAL(38,2)) AS leaves_share_y1
  FROM g
)
SELECT *, beans_share_y1 - beans_share_y0 AS beans_shift FROM shares
