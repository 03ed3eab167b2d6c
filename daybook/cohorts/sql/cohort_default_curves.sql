WITH first_defaults AS (
    SELECT account_id, min(reporting_day) AS default_day, arg_min(greatest(price - paid, 0), reporting_day) AS owed
    FROM history_rows
    WHERE in_default
    GROUP BY account_id
)
SELECT
    cohort_month, reporting_day, count(*) AS accounts, count(default_day) AS defaulted_accounts,
    count(default_day) / count(*) AS default_rate, coalesce(sum(owed), 0)::DOUBLE AS defaulted_exposure
FROM cohort_points p
LEFT JOIN first_defaults d ON d.account_id = p.account_id AND default_day <= reporting_day
GROUP BY cohort_month, reporting_day
