-- Every account on every day, with exact payments and the money released as credit.
WITH received AS (
    SELECT account_id, reporting_date, sum(cash) AS cash, sum(cash) FILTER (NOT is_deposit) AS instalments
    FROM typed_payments
    GROUP BY account_id, reporting_date
), totals AS (
    SELECT
        a.*,
        s.reporting_date,
        date_sub('day', registered_at, s.reporting_date) + 1 AS reporting_day,
        coalesce(r.cash, 0)::DECIMAL(18, 2) AS cash,
        coalesce(r.instalments, 0)::DECIMAL(18, 2) AS instalments,
        coalesce(sum(r.cash) OVER so_far, 0)::DECIMAL(18, 2) AS paid,
        coalesce(sum(r.instalments) OVER so_far, 0)::DECIMAL(18, 2) AS repaid
    FROM typed_accounts a
    LEFT JOIN date_spine s ON s.reporting_date >= registered_at
    LEFT JOIN received r ON r.account_id = a.account_id AND r.reporting_date = s.reporting_date
    WINDOW so_far AS (PARTITION BY a.account_id ORDER BY s.reporting_date)
)
SELECT
    *,
    max(reporting_day) OVER (PARTITION BY account_id) AS age,
    date_trunc('month', registered_at)::TIMESTAMP AS cohort_month,
    if(reporting_day <= included_days, NULL, if(reporting_day - included_days = 1, paid, instalments)) AS released
FROM totals
