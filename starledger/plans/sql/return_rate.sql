-- Fraction of order header rows whose status is exactly 'Returned'.
WITH c AS (
  SELECT count(*) FILTER (WHERE status = 'Returned') AS returned, count(*) AS headers
  FROM order_headers
)
SELECT CAST(CASE WHEN (headers) <> 0 THEN sign(CAST((returned) * 1 AS HUGEINT)) * sign(CAST((headers) * 1 AS HUGEINT)) * ((20000 * abs(CAST((returned) * 1 AS HUGEINT)) + abs(CAST((headers) * 1 AS HUGEINT))) // (2 * abs(CAST((headers) * 1 AS HUGEINT)))) END / 10000.0 AS DECIMAL(38,4)) AS returned_fraction FROM c
