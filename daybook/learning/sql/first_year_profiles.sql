-- The share of days in use in each 30 days of a whole first year.
WITH months AS (
    SELECT
        account_id, (reporting_day - 1) // 30 AS month, count(DISTINCT reporting_day) AS days,
        count(DISTINCT reporting_day) FILTER (status IN ('ENABLED', 'UNLOCKED')) / 30 AS share
    FROM history_rows
    WHERE reporting_day <= 360
    GROUP BY account_id, month
)
SELECT account_id, list(share ORDER BY month) AS profile FROM months GROUP BY account_id HAVING sum(days) = 360
