-- Readable payment records with exact amounts, and the midnight that reports each.
SELECT
    payment_id, account_id, channel, received_at,
    try_cast(trim(down_payment, ' ') AS BOOLEAN) AS is_deposit, paid.value AS paid_at, cash.value AS cash,
    (paid.value::DATE + 1)::TIMESTAMP AS reporting_date
FROM raw_payments
JOIN readable_instants paid ON paid.spelling = coalesce(trim(payment_effective_date, ' '), '')
JOIN readable_amounts cash ON cash.spelling = coalesce(trim(amount, ' '), '')
WHERE regexp_full_match(coalesce(down_payment, ''), ' *([Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])? *')
