SELECT
    account_id, reporting_date, reporting_date_status, reporting_day, amount, paid_total, amount_lin, paid_total_lin,
    days_disabled, perc_paid, usage_rate_last_180d, account_segmentation, portfolio_scope
FROM accounts_history_advanced
WHERE reporting_date > (SELECT max(reporting_date) - INTERVAL 3 DAY FROM date_spine)
