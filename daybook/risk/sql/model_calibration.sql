-- The last day's default probabilities against the outcomes in a given table `later_defaults`.
WITH judged AS (
    SELECT *, (account_id IN (SELECT account_id FROM later_defaults WHERE has_defaulted = 1))::INT AS outcome
    FROM ecl_by_current_threshold
    WHERE reporting_date = (SELECT max(reporting_date) FROM date_spine) AND total_pchurn IS NOT NULL
)
SELECT
    account_segmentation, stage, count(*) AS accounts, sum(outcome)::BIGINT AS defaulted_accounts,
    avg(total_pchurn) AS predicted_rate, avg(outcome) AS observed_rate, avg((total_pchurn - outcome) ** 2) AS brier_score
FROM judged
GROUP BY account_segmentation, stage
