SELECT
    branch_id, row_number() OVER (PARTITION BY branch_id ORDER BY round(provision, 6) DESC, account_id) AS priority,
    account_id, days_disabled, account_segmentation, exposure, provision
FROM ecl_by_current_threshold JOIN raw_accounts USING (account_id)
WHERE reporting_date = (SELECT max(reporting_date) FROM date_spine) AND days_disabled IS NOT NULL AND provision IS NOT NULL
QUALIFY priority <= 20
