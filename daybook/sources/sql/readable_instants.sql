-- Every readable spelling of an instant in the raw tables, with its value in UTC.
WITH spellings AS (
    SELECT trim(registration_date, ' ') AS spelling FROM raw_accounts
    UNION SELECT trim(payment_effective_date, ' ') FROM raw_payments
    UNION SELECT trim(changed_date, ' ') FROM raw_write_offs
), parts AS (
    SELECT spelling, regexp_extract(
        spelling,
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z| UTC|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['date', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM spellings
), read AS (
    SELECT
        spelling,
        try_cast(part.date || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS INT), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INT), 0)) AS value
    FROM parts
    WHERE part.date >= '0001'
)
SELECT * FROM read WHERE value IS NOT NULL
UNION ALL SELECT '', NULL
