SELECT
    paid_at::DATE::TIMESTAMP AS payment_day, coalesce(channel, 'unknown') AS channel,
    count(*) FILTER (on_time) AS payments, coalesce(sum(cash) FILTER (on_time), 0)::DOUBLE AS amount,
    count(*) FILTER (NOT on_time) AS late_payments, coalesce(sum(cash) FILTER (NOT on_time), 0)::DOUBLE AS late_amount
FROM (SELECT *, received_at < paid_at::DATE + 4 AS on_time FROM typed_payments)
WHERE paid_at IS NOT NULL
GROUP BY 1, 2
