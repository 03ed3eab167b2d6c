SELECT DISTINCT payment_id, account_id, is_deposit AS down_payment, paid_at AS payment_effective_date, cash::DOUBLE AS amount
FROM typed_payments
