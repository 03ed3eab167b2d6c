WITH cohort_values AS (
    SELECT date_trunc('month', registered_at)::TIMESTAMP AS cohort_month, sum(price)::DOUBLE AS worth
    FROM typed_accounts
    GROUP BY cohort_month
)
SELECT
    cohort_month + to_months(reporting_month::INT) AS forecast_month,
    count(*) AS cohorts,
    coalesce(sum(worth * projected_and_actual_amount_paid_percent_incr), 0) AS expected_cash,
    coalesce(sum(worth * projected_and_actual_amount_paid_percent_incr_with_scale_factor), 0) AS expected_cash_scaled
FROM cohort_projection_model future
JOIN cohort_values USING (cohort_month)
WHERE reporting_month > (
    SELECT max(reporting_month) FROM cohort_projection_model past
    WHERE past.cohort_month = future.cohort_month AND past.amount_paid_percent IS NOT NULL
)
GROUP BY forecast_month
