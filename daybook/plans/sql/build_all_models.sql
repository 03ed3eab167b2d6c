SELECT * FROM (VALUES
    ('date_spine', 'table', (SELECT count(*) FROM date_spine)),
    ('accounts_history_beginner', 'table', (SELECT count(*) FROM paid_days)),
    ('accounts_history_advanced', 'table', (SELECT count(*) FROM history_rows)),
    ('cohorts_beginner', 'table', (SELECT count(*) FROM cohorts_beginner)),
    ('cohorts_advanced', 'table', (SELECT count(*) FROM cohorts_advanced)),
    ('prepare_model_outputs', 'table', (SELECT count(*) FROM expected_default_rates)),
    ('predict_ecls', 'table', (SELECT count(*) FROM active_days)),
    ('cleaned_accounts', 'view', (SELECT count(*) FROM cleaned_accounts)),
    ('cleaned_payments', 'view', (SELECT count(*) FROM cleaned_payments)),
    ('cleaned_write_offs', 'view', (SELECT count(*) FROM cleaned_write_offs)),
    ('cohort_projection_model', 'view', (SELECT count(*) FROM cohort_projection_model)),
    ('history_defaults', 'view', (SELECT count(*) FROM history_defaults)),
    ('history_segmentations', 'view', (SELECT count(*) FROM history_segmentations)),
    ('prepare_date_samples', 'view', (SELECT count(*) FROM prepare_date_samples)),
    ('prepare_model_inputs', 'view', (SELECT count(*) FROM undrawn_model_inputs)),
    ('history_disablements', 'view', (SELECT count(*) FROM history_disablements)),
    ('probability_calculation_survival', 'view', (SELECT count(*) FROM probability_calculation_survival)),
    ('probability_of_defaulting', 'view', (SELECT count(*) FROM probability_of_defaulting)),
    ('repossession_valuation_parameters', 'view', 1)
) relations(model_name, stored_as, row_count)
