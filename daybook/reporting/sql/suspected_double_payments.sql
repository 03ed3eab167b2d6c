SELECT
    payment_id, account_id, payment_effective_date, amount, lag(payment_id) OVER alike AS previous_payment_id,
    date_sub('microsecond', lag(payment_effective_date) OVER alike, payment_effective_date) / 1e6 AS seconds_apart
FROM merge_payment_ledger
WHERE account_id IS NOT NULL AND payment_effective_date IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY account_id, amount ORDER BY payment_effective_date, payment_id)
QUALIFY seconds_apart <= 300
