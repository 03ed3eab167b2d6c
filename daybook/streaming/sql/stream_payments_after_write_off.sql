SELECT DISTINCT payment_id, account_id, paid_at AS payment_effective_date, cash::DOUBLE AS amount, write_off_status, changed_date
FROM typed_payments JOIN typed_bookings USING (account_id)
WHERE cash > 0 AND write_off_status IN ('DETACHED', 'WRITTEN_OFF')
    AND changed_date <= paid_at AND paid_at < changed_date + INTERVAL 180 DAY
