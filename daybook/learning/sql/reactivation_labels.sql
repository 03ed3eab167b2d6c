-- The spells that get a reactivation score, and whether they ended in time.
SELECT DISTINCT
    account_id, reporting_date - to_days(duration::INT) AS spell_start, account_id % 5 = 0 AS is_test,
    if(duration - date_sub('day', (SELECT max(reporting_date) FROM date_spine), reporting_date) < 37, NULL, duration < 37)::BIGINT
        AS label
FROM history_disablements
WHERE duration >= 7
