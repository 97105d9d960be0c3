SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, count(*) AS lines, sum(sales) AS sales,
  sum(sales) FILTER (loaded_at < date_trunc('month', order_date) + INTERVAL 1 MONTH) AS closing_sales,
  max(loaded_at) AS last_loaded_at
FROM order_lines GROUP BY 1, 2
