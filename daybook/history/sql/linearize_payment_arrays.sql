SELECT
    account_id,
    list(strftime(reporting_date, '%Y-%m-%d') ORDER BY reporting_date) AS reporting_dates,
    list(coalesce(released, 0)::DOUBLE ORDER BY reporting_date) AS payment_amounts,
    list(rate::DOUBLE) AS daily_rates,
    list(used::DOUBLE ORDER BY reporting_date) AS payment_amount_lin_excl_dp
FROM credit_days
WHERE reporting_date IS NOT NULL
GROUP BY account_id
