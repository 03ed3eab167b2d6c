WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at, payment_id, cash) AS payments
    FROM typed_payments JOIN typed_accounts USING (account_id)
    WHERE cash IS NOT NULL
)
SELECT DISTINCT ON (account_id) account_id, payment_id, received_at AS unlocked_at, paid::DOUBLE AS paid_total, payments
FROM (SELECT *, sum(cash) OVER (PARTITION BY account_id ORDER BY payments) AS paid FROM numbered)
WHERE paid >= price
ORDER BY payments
