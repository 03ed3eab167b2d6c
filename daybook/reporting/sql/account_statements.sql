WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY paid_at, cash) AS line_number
    FROM typed_payments JOIN typed_accounts USING (account_id)
    WHERE paid_at IS NOT NULL AND cash IS NOT NULL
)
SELECT
    account_id, line_number, paid_at AS payment_effective_date, cash::DOUBLE AS amount,
    (sum(cash) OVER so_far)::DOUBLE AS paid_to_date, (price - sum(cash) OVER so_far)::DOUBLE AS remaining,
    date_sub('second', lag(paid_at) OVER so_far, paid_at) AS seconds_since_previous
FROM lines
WINDOW so_far AS (PARTITION BY account_id ORDER BY line_number)
