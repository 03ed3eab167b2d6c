SELECT
    reporting_date, state, count(*) AS accounts, count(*) FILTER (state IS DISTINCT FROM yesterday) AS entered_accounts,
    sum(owed)::DOUBLE AS outstanding, sum(cash)::DOUBLE AS collected, coalesce(sum(used), 0)::DOUBLE AS consumed
FROM (SELECT *, lag(state) OVER (PARTITION BY account_id ORDER BY reporting_date) AS yesterday FROM state_days)
GROUP BY reporting_date, state
