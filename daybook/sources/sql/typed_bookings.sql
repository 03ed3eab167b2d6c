-- Every readable write-off booking.
SELECT account_id, write_off_status, value AS changed_date
FROM raw_write_offs
JOIN readable_instants ON spelling = coalesce(trim(changed_date, ' '), '')
