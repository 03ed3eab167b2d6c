-- The devices that work on one day and not on the next, in a `date_spine` given with days beyond the last payment.
SELECT
    today.account_id, today.branch_id, today.reporting_date AS cut_off_date,
    date_sub('day', (SELECT max(reporting_date) FROM typed_payments), today.reporting_date) AS days_left,
    daily_rate, today.owed::DOUBLE AS outstanding
FROM state_days today
JOIN state_days eve ON eve.account_id = today.account_id AND eve.reporting_date + INTERVAL 1 DAY = today.reporting_date
JOIN cleaned_accounts terms ON terms.account_id = today.account_id
WHERE eve.state = 'CURRENT' AND today.state LIKE 'LATE%'
    AND today.reporting_date > (SELECT max(reporting_date) FROM typed_payments)
