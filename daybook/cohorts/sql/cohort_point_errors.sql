-- Each curve point over the accounts with a positive price, and its standard error by linearization.
WITH priced AS (
    SELECT *, sum(paid) OVER point / sum(price) OVER point AS share
    FROM cohort_points
    WHERE price > 0
    WINDOW point AS (PARTITION BY cohort_month, reporting_day)
)
SELECT
    cohort_month, reporting_day, count(*) AS accounts, any_value(share) AS amount_paid_percent,
    sqrt(sum((paid - share * price) ** 2)) / sum(price) AS linear_error
FROM priced
GROUP BY cohort_month, reporting_day
