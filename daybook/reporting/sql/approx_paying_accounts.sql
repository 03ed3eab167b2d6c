SELECT s.reporting_date, market, count(*) AS payments, count(DISTINCT account_id) AS paying_accounts
FROM typed_payments
JOIN typed_accounts USING (account_id)
JOIN account_markets USING (account_id)
JOIN date_spine s ON paid_at >= s.reporting_date - INTERVAL 30 DAY AND paid_at < s.reporting_date
WHERE cash > 0
GROUP BY s.reporting_date, market
