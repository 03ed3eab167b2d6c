WITH spells AS (
    SELECT product_id, duration, event, arg_min(segment, position) AS account_segmentation
    FROM history_disablements spell
    JOIN history_rows first_day
        ON first_day.account_id = spell.account_id AND first_day.reporting_date = spell.reporting_date - to_days(duration::INT)
    GROUP BY spell.account_id, spell.reporting_date, product_id, duration, event
), observed AS (
    SELECT
        product_id, account_segmentation, duration,
        (sum(count(*)) OVER (PARTITION BY product_id, account_segmentation ORDER BY duration DESC))::BIGINT AS at_risk,
        count(*) FILTER (event = 1) AS num_events
    FROM spells
    GROUP BY product_id, account_segmentation, duration
)
SELECT
    *,
    product(1 - num_events / at_risk) OVER so_far AS survival_proba,
    nullif(survival_proba, 0) * sqrt(sum(num_events / nullif(at_risk * (at_risk - num_events), 0)) OVER so_far) AS standard_error
FROM observed
WINDOW so_far AS (PARTITION BY product_id, account_segmentation ORDER BY duration)
