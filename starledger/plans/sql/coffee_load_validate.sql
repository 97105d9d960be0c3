WITH areas AS (
  SELECT *, state_id IS NOT NULL AND state_id IN (SELECT state_id FROM states) AS ok FROM area_codes
), facts AS (
  SELECT *, area_id IN (SELECT area_id FROM areas WHERE ok) AS has_area,
    product_id IN (SELECT product_id FROM coffee_products) AS has_product
  FROM coffee_facts
), counts AS (
  SELECT 'area_codes' AS table_name, 'no_state' AS rule, count(*) AS row_count, NULL AS sales, NULL AS profit FROM areas WHERE NOT ok
  UNION ALL SELECT 'area_codes', 'accepted', count(*), NULL, NULL FROM areas WHERE ok
  UNION ALL SELECT 'coffee_facts', 'no_area', count(*), sum(sales), sum(profit) FROM facts WHERE NOT has_area
  UNION ALL SELECT 'coffee_facts', 'no_product', count(*), sum(sales), sum(profit) FROM facts WHERE NOT has_product
  UNION ALL SELECT 'coffee_facts', 'accepted', count(*), sum(sales), sum(profit) FROM facts WHERE has_area AND has_product
)
SELECT * FROM counts WHERE row_count > 0 OR rule = 'accepted'
