-- Every account-day with its credit. The balance is the running surplus above its lowest point so far.
WITH surpluses AS (
    SELECT *, sum(greatest(released, 0) - coalesce(rate, 0)) OVER (PARTITION BY account_id ORDER BY reporting_date) AS surplus
    FROM paid_days
), balances AS (
    SELECT *, if(reporting_date IS NULL, NULL, surplus - least(min(surplus) OVER so_far, 0))::DECIMAL(18, 2) AS credit
    FROM surpluses
    WINDOW so_far AS (PARTITION BY account_id ORDER BY reporting_date)
), uses AS (
    SELECT *, if(rate IS NULL, NULL, lag(credit, 1, 0) OVER by_day + greatest(released, 0) - credit) AS used
    FROM balances
    WINDOW by_day AS (PARTITION BY account_id ORDER BY reporting_date)
)
SELECT
    *,
    (sum(used) OVER in_order)::DECIMAL(18, 2) AS consumed,
    if(lag(used) OVER in_order > 0 AND used = 0 AND paid < price, reporting_date, NULL) AS cut_off_today
FROM uses
WINDOW in_order AS (PARTITION BY account_id ORDER BY reporting_date)
