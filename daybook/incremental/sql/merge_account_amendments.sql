WITH deciding AS (SELECT DISTINCT ON (account_id) * FROM account_amendments ORDER BY changed_at DESC, amendment_id DESC)
SELECT *, NULL::BIGINT AS amendment_id FROM cleaned_accounts ANTI JOIN deciding USING (account_id)
UNION ALL
SELECT account_id, registration_date, unlock_price, down_payment, down_payment_days_included, daily_rate, amendment_id
FROM deciding
WHERE NOT is_deleted
