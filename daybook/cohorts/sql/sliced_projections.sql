-- The cohort projection of every slice.
WITH cells AS (
    SELECT
        slice, cohort_month, month, share, gain,
        if(share IS NULL, typical_gain, NULL) AS fill, if(share IS NULL, typical_start, NULL) AS fill_start
    FROM (SELECT DISTINCT slice, cohort_month FROM sliced_curves)
    JOIN sliced_benchmarks USING (slice)
    LEFT JOIN sliced_curves USING (slice, cohort_month, month)
), scales AS (
    SELECT slice, cohort_month, max(share) / nullif(min(fill_start), 0) AS scale_factor FROM cells GROUP BY slice, cohort_month
), steps AS (
    SELECT *, coalesce(gain, fill) AS plain, coalesce(gain, fill * scale_factor) AS scaled
    FROM cells JOIN scales USING (slice, cohort_month)
)
SELECT
    slice, cohort_month, month AS reporting_month, share AS amount_paid_percent, gain AS amount_paid_percent_incr,
    fill AS projected_paid_percent_incr, fill_start AS reference_paid_percent, scale_factor,
    plain AS projected_and_actual_amount_paid_percent_incr,
    scaled AS projected_and_actual_amount_paid_percent_incr_with_scale_factor,
    sum(plain) OVER so_far AS projected_and_actual_amount_paid_percent,
    sum(scaled) OVER so_far AS projected_and_actual_amount_paid_percent_with_scale_factor
FROM steps
WINDOW so_far AS (PARTITION BY slice, cohort_month ORDER BY month)
