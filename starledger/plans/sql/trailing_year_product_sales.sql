-- Sales of the trailing twelve months per product name, by joining each month with the lines of its years.
WITH j AS (
  SELECT p.product_name, date_trunc('month', l.order_date)::DATE AS month, l.sales
  FROM order_lines l JOIN products p USING (product_id) WHERE l.order_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS order_month, min(month) AS first FROM j
), sums AS (
  SELECT j.product_name, m.order_month, m.first,
         count(*) FILTER (j.month > m.order_month - INTERVAL 12 MONTH) AS lines,
         sum(j.sales) FILTER (j.month > m.order_month - INTERVAL 12 MONTH) AS sales,
         sum(j.sales) FILTER (j.month <= m.order_month - INTERVAL 12 MONTH) AS before
  FROM months m JOIN j ON j.month <= m.order_month AND j.month > m.order_month - INTERVAL 24 MONTH
  GROUP BY ALL
), known AS (
  SELECT *, CASE WHEN order_month - INTERVAL 23 MONTH >= first THEN before END AS prior,
         CAST((sales - prior) * 100 AS HUGEINT) AS n, CAST(prior * 100 AS HUGEINT) AS d
  FROM sums WHERE lines > 0
)
SELECT product_name, order_month, lines, CAST(sales AS DECIMAL(38,2)) AS sales, CAST(prior AS DECIMAL(38,2)) AS prior_sales,
       CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) END::DECIMAL(38,2) AS change_pct
FROM known
