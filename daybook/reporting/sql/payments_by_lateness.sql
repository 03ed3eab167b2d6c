SELECT
    date_trunc('month', paid_at)::TIMESTAMP AS payment_month, coalesce(channel, 'unknown') AS channel,
    coalesce(state, 'NONE') AS state, count(*) AS payments, count(DISTINCT p.account_id) AS accounts, sum(p.cash)::DOUBLE AS amount
FROM typed_payments p
LEFT JOIN state_days d ON d.account_id = p.account_id AND d.reporting_date = paid_at::DATE
WHERE paid_at IS NOT NULL AND p.cash > 0
GROUP BY 1, 2, 3
