SELECT
    slice[length('category ') + 1:] AS category, cohort_month, reporting_month, amount_paid_percent, scale_factor,
    projected_and_actual_amount_paid_percent, projected_and_actual_amount_paid_percent_with_scale_factor
FROM sliced_projections
WHERE slice LIKE 'category %'
