-- The accounts that get a repayment forecast, and what they really repaid.
SELECT
    account_id, account_id % 5 = 0 AS is_test,
    max(least(greatest(perc_paid, 0), 1)) FILTER (reporting_day = 360) AS actual
FROM history_rows
GROUP BY account_id
HAVING bool_or(reporting_day = 120 AND perc_paid IS NOT NULL)
