-- Active days with the lifetime risk of the threshold that each has last passed.
WITH placed AS (
    SELECT *, list_max([tenths / 10 FOR tenths IN range(10) IF tenths / 10 <= if(perc_paid < 0, 0, perc_paid)]) AS threshold
    FROM active_days
)
SELECT * FROM placed day, LATERAL (
    SELECT sum(p_churn_incr) AS life_chance, sum(r_churn_incr) AS life_loss
    FROM expected_default_rates rates
    WHERE rates.account_segmentation = day.account_segmentation
        AND perc_paid_current = day.threshold AND perc_paid_chunk_end > day.perc_paid
)
