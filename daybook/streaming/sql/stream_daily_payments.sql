SELECT
    account_id, reporting_date, count(*) AS payments, coalesce(sum(cash), 0)::DOUBLE AS amount,
    coalesce(sum(cash) FILTER (NOT is_deposit), 0)::DOUBLE AS amount_excl_dp
FROM typed_payments
WHERE account_id IS NOT NULL AND paid_at IS NOT NULL
GROUP BY account_id, reporting_date
