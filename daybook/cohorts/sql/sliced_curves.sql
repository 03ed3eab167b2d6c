-- Cohort curves with their monthly gains, for slices of the history: the whole, each category, each earlier cut.
WITH taken AS (
    SELECT * FROM paid_days JOIN account_categories USING (account_id) WHERE (reporting_day - 1) % 30 = 0
), sliced AS (
    SELECT *, 'category ' || category AS slice, age AS age_then FROM taken
    UNION ALL BY NAME
    SELECT *, 'holdout ' || dropped AS slice, age - dropped AS age_then
    FROM (SELECT *, unnest([0, 90, 180, 360]) AS dropped FROM taken)
    WHERE reporting_date + to_days(dropped) <= (SELECT max(reporting_date) FROM date_spine)
), youngest AS (
    SELECT slice, cohort_month, min(age_then) AS least_age FROM sliced GROUP BY slice, cohort_month
), curves AS (
    SELECT
        slice, cohort_month, (reporting_day // 30)::DOUBLE AS month,
        (100 * sum(paid))::BIGINT / nullif((100 * sum(price))::BIGINT, 0) + 0 AS share
    FROM sliced JOIN youngest USING (slice, cohort_month)
    WHERE reporting_day <= least_age
    GROUP BY slice, cohort_month, month
)
SELECT now.*, now.share - if(now.month = 0, 0, earlier.share) AS gain
FROM curves now
LEFT JOIN curves earlier ON (earlier.slice, earlier.cohort_month, earlier.month + 1) = (now.slice, now.cohort_month, now.month)
