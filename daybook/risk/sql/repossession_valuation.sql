SELECT
    category,
    count(DISTINCT account_id) AS defaulted_accounts,
    count(DISTINCT account_id) FILTER (repossession_id IS NOT NULL) AS repossessed_accounts,
    repossessed_accounts / defaulted_accounts AS probability_of_repossession,
    count(resale_amount) FILTER (price > 0) AS sold_units,
    sum(resale_amount) FILTER (price > 0) / sum(price) FILTER (price > 0 AND resale_amount IS NOT NULL) AS repossession_value
FROM typed_accounts
JOIN account_categories USING (account_id)
LEFT JOIN repossessions USING (account_id)
WHERE account_id IN (SELECT account_id FROM history_defaults WHERE has_defaulted = 1)
GROUP BY ROLLUP (category)
HAVING count(*) > 0
