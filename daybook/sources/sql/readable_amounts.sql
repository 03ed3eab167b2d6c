-- Every readable spelling of a number in the raw tables, with its exact value.
WITH spellings AS (
    SELECT trim(amount, ' ') AS spelling FROM raw_payments
    UNION SELECT trim(unnest([unlock_price, down_payment, down_payment_days_included, daily_rate]), ' ') FROM raw_accounts
)
SELECT spelling, try_cast(spelling AS DECIMAL(18, 2)) AS value
FROM spellings
WHERE regexp_full_match(spelling, '[+-]?\d{1,12}(\.\d{1,2})?')
UNION ALL SELECT '', NULL
