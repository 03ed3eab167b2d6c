-- Readable contracts with exact amounts.
SELECT
    account_id, product_id, branch_id,
    registered.value AS registered_at, price.value AS price, deposit.value AS deposit,
    included.value AS included_days, rate.value AS rate, price.value - deposit.value AS financed
FROM raw_accounts
JOIN readable_instants registered ON registered.spelling = coalesce(trim(registration_date, ' '), '')
JOIN readable_amounts price ON price.spelling = coalesce(trim(unlock_price, ' '), '')
JOIN readable_amounts deposit ON deposit.spelling = coalesce(trim(down_payment, ' '), '')
JOIN readable_amounts included ON included.spelling = coalesce(trim(down_payment_days_included, ' '), '')
JOIN readable_amounts rate ON rate.spelling = coalesce(trim(daily_rate, ' '), '')
