-- The first in-scope row of each account-day, with the risk of its lateness.
WITH active AS (
    SELECT DISTINCT ON (account_id, reporting_date) * FROM history_rows WHERE status IN ('ENABLED', 'DISABLED') ORDER BY position
)
SELECT
    account_id, branch_id, reporting_date, reporting_day, days_disabled, perc_paid, financed, repaid,
    if(perc_paid < 0.1, '0. At registration', segment) AS account_segmentation,
    coalesce(immediate_prob_churn, 0) AS late_chance,
    late_chance * (1 - perc_paid) + 0 AS late_loss
FROM active
LEFT JOIN probability_of_defaulting
    ON days_since_cutoff = days_disabled AND perc_paid_bucket_start <= perc_paid AND perc_paid < perc_paid_bucket_end
