WITH months AS (
  SELECT DISTINCT area_id, date_trunc('month', fact_date)::DATE AS m FROM coffee_facts
), span AS (
  SELECT area_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM months GROUP BY area_id
), missing AS (
  SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY area_id ORDER BY m) AS run
  FROM span ANTI JOIN months USING (area_id, m)
)
SELECT area_id, min(m) AS gap_start, max(m) AS gap_end, count(*)::INT AS months
FROM missing GROUP BY area_id, run
