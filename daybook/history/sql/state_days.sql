-- Every dated account-day once, with its lateness state and balance.
WITH days AS (
    SELECT DISTINCT ON (account_id, reporting_date) * FROM history_rows WHERE reporting_date IS NOT NULL ORDER BY position DESC
)
SELECT
    account_id, product_id, branch_id, reporting_date, cash, used, paid, greatest(price - paid, 0) AS owed,
    CASE
        WHEN write_off_status IS NOT NULL THEN 'WRITTEN_OFF'
        WHEN status = 'ENABLED' THEN 'CURRENT'
        WHEN status = 'DISABLED' THEN 'LATE_' || list_max([step FOR step IN [0, 30, 90, 180] IF step <= coalesce(days_disabled, 0)])
        ELSE coalesce(status, 'UNKNOWN')
    END AS state
FROM days
