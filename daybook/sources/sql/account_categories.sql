-- Each account's kind of product.
SELECT account_id, coalesce(category, 'unknown') AS category
FROM raw_accounts LEFT JOIN products USING (product_id)
