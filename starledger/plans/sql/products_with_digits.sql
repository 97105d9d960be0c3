-- Product rows whose name contains an ASCII digit.
SELECT product_name FROM products WHERE regexp_matches(product_name, '[0-9]')
