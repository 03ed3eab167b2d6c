WITH points AS (
    SELECT
        date_trunc('month', registered_at)::TIMESTAMP AS cohort_month,
        ceil(date_sub('day', registered_at, reporting_date) / 30)::BIGINT AS reporting_month,
        count(*) AS payments, sum(cash) AS cash
    FROM typed_payments JOIN typed_accounts USING (account_id)
    WHERE cash IS NOT NULL AND registered_at <= reporting_date
    GROUP BY cohort_month, reporting_month
)
SELECT
    * EXCLUDE (cash), cash::DOUBLE AS amount,
    (sum(cash) OVER (PARTITION BY cohort_month ORDER BY reporting_month))::DOUBLE AS paid_total
FROM points
