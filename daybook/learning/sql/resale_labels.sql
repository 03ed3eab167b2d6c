-- The devices that get a resale value, and what they really fetched.
SELECT repossession_id, account_id, account_id % 5 = 0 AS is_test, resale_amount / price AS actual
FROM repossessions JOIN typed_accounts USING (account_id)
WHERE price > 0
