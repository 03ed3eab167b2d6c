WITH by_chunk AS (SELECT *, unnest(range(10)) AS index_chunk FROM history_defaults)
SELECT
    index_chunk,
    reporting_date AS sample_end_date,
    count(*) AS accounts,
    count(*) FILTER (has_defaulted = 0 AND perc_paid < (index_chunk + 1) / 10) AS censored_accounts,
    censored_accounts / accounts AS censored_percent
FROM by_chunk JOIN date_spine ON registration_date <= reporting_date
GROUP BY index_chunk, reporting_date
