WITH rated AS (
    SELECT DISTINCT ON (d.account_id, reporting_date)
        d.account_id, reporting_date, greatest(released, 0) AS top_up, coalesce(a.daily_rate, rate) AS rate
    FROM paid_days d
    LEFT JOIN account_amendments a
        ON a.account_id = d.account_id AND changed_at <= reporting_date AND NOT is_deleted AND daily_rate IS NOT NULL
    WHERE reporting_date IS NOT NULL
    ORDER BY changed_at DESC, amendment_id DESC
), surpluses AS (
    SELECT *, sum(top_up - coalesce(rate, 0)) OVER (PARTITION BY account_id ORDER BY reporting_date) AS surplus FROM rated
), balances AS (
    SELECT *, surplus - least(min(surplus) OVER (PARTITION BY account_id ORDER BY reporting_date), 0) AS credit FROM surpluses
), uses AS (
    SELECT *, if(rate IS NULL, NULL, lag(credit, 1, 0) OVER (PARTITION BY account_id ORDER BY reporting_date) + top_up - credit) AS used
    FROM balances
)
SELECT
    account_id, reporting_date, rate::DOUBLE AS daily_rate, used::DOUBLE AS amount_lin,
    (sum(used) OVER (PARTITION BY account_id ORDER BY reporting_date))::DOUBLE AS paid_total_lin,
    credit::DOUBLE AS credit_balance
FROM uses
