WITH taken AS (
    SELECT *, date_trunc(grain, registered_at)::TIMESTAMP AS cohort_start
    FROM (SELECT *, unnest(['quarter', 'year']) AS grain FROM paid_days WHERE (reporting_day - 1) % 30 = 0)
    JOIN account_markets USING (account_id)
), youngest AS (
    SELECT grain, market, cohort_start, min(age) AS least_age FROM taken GROUP BY grain, market, cohort_start
)
SELECT
    grain, market, cohort_start, reporting_day, count(*) AS accounts, sum(paid)::DOUBLE AS paid_total,
    sum(price)::DOUBLE AS unlock_price, sum(paid) / nullif(sum(price), 0) + 0 AS amount_paid_percent
FROM taken JOIN youngest USING (grain, market, cohort_start)
WHERE reporting_day <= least_age
GROUP BY grain, market, cohort_start, reporting_day
