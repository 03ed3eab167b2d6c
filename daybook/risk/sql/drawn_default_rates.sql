-- The rates that follow from the draws in a given table `prepare_model_inputs`.
WITH scored AS (
    SELECT
        *,
        has_defaulted = 1 AND perc_paid_chunk_start <= perc_paid AND perc_paid < perc_paid_chunk_end AS lost,
        has_defaulted = 0 AND rnd * (10 - index_chunk) < 0.4 AS drawn
    FROM prepare_model_inputs
), means AS (
    SELECT
        perc_paid_current, account_segmentation, sample_end_date, perc_paid_chunk_start, perc_paid_chunk_end,
        count(*) AS number_of_accounts,
        count(*) FILTER (lost OR (drawn AND perc_paid < perc_paid_chunk_start)) / count(*) AS p_churn_incr,
        avg(1 - if(lost, perc_paid, if(drawn AND perc_paid < perc_paid_chunk_end, perc_paid_chunk_start, 1))) AS r_churn_incr
    FROM scored
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, sum(p_churn_incr) OVER ahead AS p_churn, sum(r_churn_incr) OVER ahead AS r_churn
FROM means
WINDOW ahead AS (PARTITION BY perc_paid_current, account_segmentation ORDER BY perc_paid_chunk_start DESC)
