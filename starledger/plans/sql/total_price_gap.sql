-- Total actual sales minus total expected price over lines with a listed product.
SELECT CAST(sum(l.sales) - sum(p.unit_price * l.quantity * (1 - l.discount) + l.ship_cost) AS DECIMAL(38,7)) AS total_diff
FROM order_lines l JOIN products p ON p.product_id = l.product_id
