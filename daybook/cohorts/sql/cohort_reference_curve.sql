SELECT
    month AS reporting_month, cohorts, oldest_cohort, newest_cohort,
    typical_gain AS projected_paid_percent_incr, typical_start AS reference_paid_percent
FROM sliced_benchmarks
WHERE slice = 'holdout 0'
