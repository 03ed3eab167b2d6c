SELECT
    cut.slice[length('holdout ') + 1:]::BIGINT AS holdout_days, cohort_month, reporting_month,
    uncut.amount_paid_percent AS actual_percent,
    cut.projected_and_actual_amount_paid_percent AS projected_percent,
    cut.projected_and_actual_amount_paid_percent_with_scale_factor AS projected_percent_scaled,
    projected_percent - actual_percent AS miss,
    projected_percent_scaled - actual_percent AS miss_scaled
FROM sliced_projections cut
JOIN cohort_projection_model uncut USING (cohort_month, reporting_month)
WHERE cut.slice LIKE 'holdout %' AND cut.amount_paid_percent IS NULL AND uncut.amount_paid_percent IS NOT NULL
