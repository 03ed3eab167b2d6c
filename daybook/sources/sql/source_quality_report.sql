WITH accounts AS (
    SELECT
        (SELECT count(*) FROM raw_accounts) AS table_rows,
        (SELECT count(*) FROM raw_accounts) - count(*) AS unreadable,
        count(*) FILTER (registered_at IS NULL OR financed + included_days + rate IS NULL) AS missing_value,
        count(*) FILTER (financed <= 0) AS nothing_financed,
        count(*) FILTER (rate <= 0) AS rate_not_positive,
        count(*) FILTER (included_days <> floor(included_days)) AS fractional_days
    FROM typed_accounts
), payments AS (
    SELECT
        (SELECT count(*) FROM raw_payments) AS table_rows,
        (SELECT count(*) FROM raw_payments) - count(*) AS unreadable,
        count(*) FILTER (p.account_id IS NULL OR is_deposit IS NULL OR paid_at IS NULL OR cash IS NULL) AS missing_value,
        count(*) FILTER (cash <= 0) AS amount_not_positive,
        count(*) FILTER (paid_at::DATE < registered_at::DATE) AS before_registration,
        count(p.account_id) - count(a.account_id) AS unknown_account
    FROM typed_payments p LEFT JOIN typed_accounts a ON p.account_id = a.account_id
), bookings AS (
    SELECT
        (SELECT count(*) FROM raw_write_offs) AS table_rows,
        (SELECT count(*) FROM raw_write_offs) - count(*) AS unreadable,
        count(*) FILTER (b.account_id IS NULL OR write_off_status IS NULL OR changed_date IS NULL) AS missing_value,
        count(*) FILTER (write_off_status NOT IN ('DETACHED', 'WRITTEN_OFF')) AS unknown_status,
        count(b.account_id) - count(a.account_id) AS unknown_account
    FROM typed_bookings b LEFT JOIN typed_accounts a ON b.account_id = a.account_id
), checks AS (
    SELECT 'raw_accounts' AS table_name, * FROM accounts
    UNION ALL BY NAME SELECT 'raw_payments' AS table_name, * FROM payments
    UNION ALL BY NAME SELECT 'raw_write_offs' AS table_name, * FROM bookings
)
SELECT table_name, rule_name, failing_rows, table_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME rule_name VALUE failing_rows)
