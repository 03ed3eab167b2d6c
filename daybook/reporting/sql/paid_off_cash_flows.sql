-- The advance and the instalments of every paid-off contract that has both.
SELECT
    account_id, (cash_price - deposit)::DOUBLE AS advance, count(*) AS flows, sum(instalments)::DOUBLE AS repaid,
    list({'day': reporting_day, 'cash': instalments::DOUBLE}) AS schedule
FROM paid_days JOIN products USING (product_id)
WHERE instalments > 0 AND cash_price > deposit
    AND account_id IN (SELECT account_id FROM paid_days WHERE reporting_day = age AND paid >= price)
GROUP BY account_id, advance
