WITH losses AS (
    SELECT account_id, price, min(changed_date) AS lost_at
    FROM cleaned_write_offs JOIN typed_accounts USING (account_id)
    WHERE write_off_status IN ('DETACHED', 'WRITTEN_OFF') AND changed_date IS NOT NULL
    GROUP BY account_id, price
), followed AS (
    SELECT
        *,
        (SELECT coalesce(sum(cash), 0) FROM typed_payments WHERE account_id = losses.account_id AND paid_at < lost_at) AS earlier,
        (SELECT coalesce(sum(cash), 0) FROM typed_payments WHERE account_id = losses.account_id AND paid_at >= lost_at) AS later,
        (SELECT coalesce(sum(resale_amount), 0) FROM repossessions WHERE account_id = losses.account_id) AS resold
    FROM losses
)
SELECT
    date_trunc('month', lost_at)::TIMESTAMP AS write_off_month, count(*) AS accounts,
    sum(greatest(price - earlier, 0))::DOUBLE AS written_off_amount,
    sum(later)::DOUBLE AS cash_recovered, sum(resold)::DOUBLE AS resale_recovered,
    sum(later + resold) / nullif(written_off_amount, 0) AS recovery_rate
FROM followed
GROUP BY write_off_month
