WITH islands AS (
    SELECT *, reporting_date::DATE - (row_number() OVER (PARTITION BY account_id, state ORDER BY reporting_date))::INT AS island
    FROM state_days
)
SELECT
    account_id, min(reporting_date) AS start_date, max(reporting_date) AS end_date, state, count(*) AS days,
    sum(cash)::DOUBLE AS collected, lead(state) OVER (PARTITION BY account_id ORDER BY min(reporting_date)) AS next_state
FROM islands
GROUP BY account_id, state, island
