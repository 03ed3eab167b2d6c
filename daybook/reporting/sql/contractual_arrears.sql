WITH closes AS (
    SELECT
        e.account_id, close_date, state, paid_total, paid, price, price - financed AS deposit, included_days, rate,
        reporting_day - 1 AS days_old, (rate > 0 AND financed IS NOT NULL AND included_days IS NOT NULL) IS TRUE AS known
    FROM account_month_ends e
    JOIN paid_days d ON d.account_id = e.account_id AND d.reporting_date = e.close_date
    WHERE active
), dues AS (
    SELECT *, if(t = 0, 0, least(price, deposit + rate * greatest(floor(t - included_days), 0)::INT)) AS asked
    FROM (SELECT *, unnest(range(days_old + 1)) AS t FROM closes)
)
SELECT
    account_id, close_date, state, paid_total,
    if(known, arg_max(asked, t), NULL)::DOUBLE AS scheduled,
    if(known, greatest(arg_max(asked - paid, t), 0), NULL)::DOUBLE AS arrears,
    if(known, count(*) FILTER (t >= 1 AND asked > paid), NULL) AS days_past_due
FROM dues
GROUP BY account_id, close_date, state, paid_total, known
