WITH bought AS (
  SELECT DISTINCT customer_name, date_trunc('month', order_date)::DATE AS m
  FROM order_lines JOIN customers USING (customer_id) WHERE order_date IS NOT NULL
), cohorts AS (
  SELECT *, min(m) OVER (PARTITION BY customer_name) AS cohort_month FROM bought
), buyers AS (
  SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_since, count(*) AS buyers
  FROM cohorts GROUP BY ALL
), sized AS (
  SELECT *, max(buyers) FILTER (months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size FROM buyers
)
SELECT *, (((buyers * 20000 + cohort_size) // (2 * cohort_size)) / 100.0)::DECIMAL(38,2) AS retained_pct FROM sized
