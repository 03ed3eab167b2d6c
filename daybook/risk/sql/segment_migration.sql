WITH reached AS (SELECT DISTINCT *, round(perc_paid_current * 10) AS tenths FROM history_segmentations)
SELECT
    here.perc_paid_current,
    here.account_segmentation AS from_segment,
    coalesce(
        further.account_segmentation,
        if(here.account_id IN (SELECT account_id FROM history_defaults WHERE has_defaulted = 1), 'DEFAULTED', 'OPEN')
    ) AS to_segment,
    count(*) AS accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY here.perc_paid_current, here.account_segmentation) AS account_share
FROM reached here
LEFT JOIN reached further ON further.account_id = here.account_id AND further.tenths = here.tenths + 1
WHERE here.tenths <= 8
GROUP BY 1, 2, 3
