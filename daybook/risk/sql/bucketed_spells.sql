-- Spells with the bounds of their repayment bucket.
SELECT *, if(perc_paid <= 0.1, [0, 0.1], if(perc_paid <= 0.5, [0.1, 0.5], [0.5, 1]))::DOUBLE[] AS bucket
FROM history_disablements
