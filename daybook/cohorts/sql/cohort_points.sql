-- The account-days behind the monthly cohort curves.
WITH taken AS (SELECT * FROM paid_days WHERE (reporting_day - 1) % 30 = 0)
SELECT * FROM taken WHERE reporting_day <= (SELECT min(age) FROM taken peers WHERE peers.cohort_month = taken.cohort_month)
