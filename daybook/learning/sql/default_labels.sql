-- The accounts that get an early default score, and what became of them.
SELECT account_id, account_id % 5 = 0 AS is_test, max(in_default::BIGINT) FILTER (reporting_day = 540) AS label
FROM history_rows
GROUP BY account_id
HAVING bool_or(reporting_day = 120)
