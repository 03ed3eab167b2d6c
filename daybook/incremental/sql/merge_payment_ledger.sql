SELECT DISTINCT ON (payment_id)
    payment_id, account_id, is_deposit AS down_payment, paid_at AS payment_effective_date, cash::DOUBLE AS amount,
    received_at, min(received_at) OVER (PARTITION BY payment_id) AS first_received_at
FROM typed_payments
ORDER BY received_at DESC, cash DESC NULLS LAST, paid_at DESC NULLS LAST, account_id DESC NULLS LAST, is_deposit DESC NULLS LAST
