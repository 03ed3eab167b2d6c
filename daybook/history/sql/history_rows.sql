-- Every account-day once per write-off status in force, with status, lateness and usage.
WITH cut_offs AS (
    SELECT *, max(cut_off_today) OVER (PARTITION BY account_id ORDER BY reporting_date) AS cut_off_at FROM credit_days
), repeated AS (
    SELECT
        d.*,
        write_off_status,
        row_number() OVER (PARTITION BY d.account_id ORDER BY reporting_date, write_off_status NULLS FIRST) AS position,
        CASE
            WHEN write_off_status IS NOT NULL THEN write_off_status
            WHEN reporting_day <= included_days THEN 'ENABLED'
            WHEN paid >= price THEN 'UNLOCKED'
            WHEN used > 0 THEN 'ENABLED'
            WHEN used <= 0 THEN 'DISABLED'
        END AS status,
        if(used = 0 AND (paid >= price) IS NOT TRUE, date_sub('day', cut_off_at, reporting_date), NULL) AS days_disabled,
        (repaid * 100::HUGEINT)::BIGINT / nullif((financed * 100::HUGEINT)::BIGINT, 0) + 0 AS perc_paid
    FROM cut_offs d
    LEFT JOIN cleaned_write_offs w ON w.account_id = d.account_id AND reporting_date >= changed_date
), rated AS (
    SELECT *, sum(((status IN ('ENABLED', 'UNLOCKED')) IS TRUE)::INT) OVER recent / least(position, 181) AS usage
    FROM repeated
    WINDOW recent AS (PARTITION BY account_id ORDER BY position ROWS 180 PRECEDING)
)
SELECT
    *,
    CASE WHEN usage >= 0.95 THEN 'A' WHEN usage >= 0.9 THEN 'B' WHEN usage >= 0.6 THEN 'C' ELSE 'D' END AS segment,
    (status IS DISTINCT FROM 'UNLOCKED' AND (status IN ('DETACHED', 'WRITTEN_OFF') OR days_disabled >= 180)) IS TRUE AS in_default
FROM rated
