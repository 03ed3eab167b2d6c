WITH instants AS (
    SELECT
        account_id, paid_at, count(*) AS receipts, sum(cash) AS cash,
        lag(paid_at) OVER (PARTITION BY account_id ORDER BY paid_at) + INTERVAL 720 HOUR < paid_at AS after_silence
    FROM typed_payments
    WHERE account_id IS NOT NULL AND paid_at IS NOT NULL AND cash > 0
    GROUP BY account_id, paid_at
)
SELECT
    account_id, min(paid_at) AS first_payment_at, max(paid_at) AS last_payment_at,
    sum(receipts)::BIGINT AS payments, sum(cash)::DOUBLE AS amount
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY account_id ORDER BY paid_at) AS run FROM instants)
GROUP BY account_id, run
