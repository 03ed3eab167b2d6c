WITH sorted AS (
    SELECT
        date_trunc('month', reporting_date)::TIMESTAMP AS calendar_month, segment, count(*) AS n,
        list(days_disabled ORDER BY days_disabled) AS late
    FROM history_rows
    WHERE status = 'DISABLED' AND days_disabled IS NOT NULL
    GROUP BY calendar_month, segment
)
SELECT
    calendar_month, segment AS account_segmentation, n AS account_days, late[(n + 1) // 2] AS p50_days,
    late[(9 * n + 9) // 10] AS p90_days, late[(99 * n + 99) // 100] AS p99_days, late[n] AS max_days
FROM sorted
