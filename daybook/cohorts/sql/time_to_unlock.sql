WITH unlocks AS (
    SELECT account_id, min(reporting_day) FILTER (paid >= price) AS unlock_day
    FROM paid_days
    WHERE reporting_date IS NOT NULL
    GROUP BY account_id
)
SELECT
    date_trunc('quarter', registered_at)::TIMESTAMP AS cohort_quarter, category,
    count(*) AS accounts,
    count(unlock_day) AS unlocked_accounts,
    count(*) FILTER (rate <> 0 AND (unlock_day - 1 - included_days) * abs(rate) <= financed * sign(rate)) AS on_time_accounts,
    list(unlock_day ORDER BY unlock_day NULLS LAST)[(count(unlock_day) + 1) // 2] AS median_days,
    list(unlock_day ORDER BY unlock_day NULLS LAST)[(9 * count(unlock_day) + 9) // 10] AS p90_days
FROM unlocks
JOIN typed_accounts USING (account_id)
JOIN account_categories USING (account_id)
GROUP BY cohort_quarter, category
