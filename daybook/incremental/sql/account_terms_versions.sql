WITH events AS (
    SELECT account_id, NULL::TIMESTAMP AS changed_at, [price, rate] AS terms FROM typed_accounts
    UNION ALL (
        SELECT DISTINCT ON (account_id, changed_at) account_id, changed_at, if(is_deleted, NULL, [unlock_price, daily_rate])
        FROM account_amendments
        ORDER BY amendment_id DESC
    )
), changes AS (
    SELECT * FROM events
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    account_id, count(terms) OVER in_order AS version_number, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, terms[1]::DOUBLE AS unlock_price, terms[2]::DOUBLE AS daily_rate
FROM changes
WINDOW in_order AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
QUALIFY terms IS NOT NULL
