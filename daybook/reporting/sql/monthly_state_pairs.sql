-- Every account at every close, with its state a month later, if that day has come.
SELECT now.*, later.state AS next_state
FROM state_days now
LEFT JOIN state_days later ON later.account_id = now.account_id AND later.reporting_date = now.reporting_date + INTERVAL 1 MONTH
WHERE day(now.reporting_date) = 1
