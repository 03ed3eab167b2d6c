WITH flagged AS (
    SELECT DISTINCT account_id, spell.reporting_date, duration, event, paid >= price AS paid_off
    FROM history_disablements spell JOIN paid_days USING (account_id)
    WHERE reporting_day = age
)
SELECT
    limit_days::BIGINT AS limit_days, count(duration) AS spells, count(*) FILTER (event = 1) AS cured_spells,
    avg(event) AS cure_rate, count(DISTINCT account_id) AS accounts,
    count(DISTINCT account_id) FILTER (paid_off) AS paid_off_accounts
FROM unnest([30, 60, 90, 120, 180, 270, 360]) limits(limit_days)
LEFT JOIN flagged ON duration >= limit_days
GROUP BY limit_days
