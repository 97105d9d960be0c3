-- Pairs of customer names whose tidied forms are at most one edit apart, every name against every other.
WITH names AS (
  SELECT customer_name AS name, translate(trim(regexp_replace(customer_name, '[\s\x{0085}\p{Z}]+', ' ', 'g')),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form,
         count(DISTINCT customer_id) AS customers, list(DISTINCT zip) FILTER (zip IS NOT NULL) AS zips
  FROM customers WHERE customer_name IS NOT NULL GROUP BY ALL
)
SELECT a.name AS name_a, b.name AS name_b, CAST(damerau_levenshtein(a.form, b.form) AS INTEGER) AS edits,
       a.customers AS customers_a, b.customers AS customers_b,
       coalesce(len(list_intersect(a.zips, b.zips)), 0) AS shared_zips
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.form) - length(b.form)) <= 1
WHERE a.form <> '' AND b.form <> '' AND damerau_levenshtein(a.form, b.form) <= 1
