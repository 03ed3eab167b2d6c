-- Per slice and month, the means over the cohorts that fewer than six others follow.
SELECT
    slice, month, count(*) AS cohorts, min(cohort_month) AS oldest_cohort, max(cohort_month) AS newest_cohort,
    avg(gain) AS typical_gain, avg(share - gain) AS typical_start
FROM sliced_curves point
WHERE 6 > (
    SELECT count(*) FROM sliced_curves later
    WHERE later.slice = point.slice AND later.month = point.month AND later.cohort_month > point.cohort_month
)
GROUP BY slice, month
