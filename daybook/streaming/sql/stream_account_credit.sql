SELECT
    account_id, paid::DOUBLE AS paid_total, used::DOUBLE AS amount_lin, consumed::DOUBLE AS paid_total_lin,
    credit::DOUBLE AS credit_balance, if(rate > 0, (credit * 100::HUGEINT)::BIGINT // (rate * 100)::BIGINT, NULL) AS days_of_credit
FROM credit_days
WHERE reporting_day = age
