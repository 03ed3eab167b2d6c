-- The daily losses that follow from a given table `prepare_model_outputs`.
WITH risks AS (
    SELECT * FROM active_days day, LATERAL (
        SELECT sum(p_churn_incr) AS life_chance, sum(r_churn_incr) AS life_loss
        FROM prepare_model_outputs rates
        WHERE rates.account_segmentation = day.account_segmentation AND perc_paid_chunk_end > day.perc_paid
    )
)
SELECT
    account_id, reporting_date, reporting_day, days_disabled, perc_paid, account_segmentation,
    life_chance AS repayment_prob_churn, life_loss AS repayment_loss, life_chance * 0.6 * 0.2 AS repayment_recoveries,
    late_chance AS immediate_prob_churn, late_loss AS immediate_loss, late_chance * 0.6 * 0.2 AS immediate_recoveries,
    if(late_loss < immediate_recoveries, 0, late_loss - immediate_recoveries) AS immediate_ecl,
    if(life_loss < repayment_recoveries, 0, life_loss - repayment_recoveries) AS repayment_ecl,
    late_loss + (1 - late_chance) * life_loss AS total_loss,
    late_chance + (1 - late_chance) * life_chance AS total_pchurn,
    immediate_ecl + (1 - late_chance) * repayment_ecl AS total_ecl
FROM risks
