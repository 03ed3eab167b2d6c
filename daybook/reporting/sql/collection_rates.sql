WITH sums AS (
    SELECT
        date_trunc('month', reporting_date - INTERVAL 1 DAY)::TIMESTAMP AS payment_month, category,
        count(*) FILTER (billable) AS billable_days,
        coalesce(sum(rate) FILTER (billable), 0)::DOUBLE AS due,
        coalesce(sum(used) FILTER (billable), 0)::DOUBLE AS consumed,
        sum(instalments)::DOUBLE AS collected
    FROM (SELECT *, reporting_day > included_days AND paid < price AS billable FROM credit_days)
    JOIN account_categories USING (account_id)
    WHERE reporting_date IS NOT NULL
    GROUP BY payment_month, category
)
SELECT *, collected / nullif(due, 0) + 0 AS collection_rate, consumed / nullif(due, 0) + 0 AS consumption_rate FROM sums
