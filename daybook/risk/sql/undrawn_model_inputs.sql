-- The rows of the lifetime model, without their draws.
SELECT *
FROM history_defaults
LEFT JOIN history_segmentations USING (account_id)
JOIN prepare_date_samples ON sample_end_date > registration_date
