-- Every order line with its header, customer, region manager and product, and its expected price.
SELECT l.order_id, l.customer_id, l.product_id, l.priority, l.discount, l.ship_mode,
       l.order_date, l.ship_date, l.ship_cost, l.quantity, l.sales, l.loaded_at, h.status,
       c.customer_name, c.segment, m.region, m.manager, p.product_name, p.category,
       p.unit_price, p.margin,
       CAST(p.unit_price * l.quantity * (1 - l.discount) + l.ship_cost AS DECIMAL(38,7)) AS expected,
       CAST(year(l.order_date) AS INTEGER) AS order_year
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN customers c ON c.customer_id = l.customer_id
JOIN managers m ON m.region_id = c.region_id
JOIN products p ON p.product_id = l.product_id
