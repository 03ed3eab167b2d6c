-- Each account's sales territory.
SELECT account_id, coalesce(market, 'unknown') AS market
FROM raw_accounts LEFT JOIN branches USING (branch_id)
