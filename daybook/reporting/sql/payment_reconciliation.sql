SELECT
    date_trunc('month', paid_at)::TIMESTAMP AS payment_month,
    CASE
        WHEN paid_at IS NULL THEN 'undated'
        WHEN a.account_id IS NULL THEN 'unknown_account'
        WHEN d.account_id IS NULL THEN 'outside_history'
        ELSE 'counted'
    END AS outcome,
    count(*) AS payments,
    coalesce(sum(p.cash), 0)::DOUBLE AS amount
FROM typed_payments p
LEFT JOIN typed_accounts a ON a.account_id = p.account_id
LEFT JOIN paid_days d ON d.account_id = p.account_id AND d.reporting_date = p.reporting_date
GROUP BY payment_month, outcome
