WITH chances AS (
    SELECT *, unnest([0.3, 0.6, 0.9]) AS chance FROM bookable_risks WHERE day(reporting_date) = 1 AND life_loss IS NOT NULL
), scenarios AS (
    SELECT *, unnest([0.1, 0.2, 0.4]) AS worth FROM chances
), sums AS (
    SELECT
        reporting_date, chance, worth, count(*) AS accounts,
        sum(financed * (
            greatest(late_loss - late_chance * chance * worth, 0)
            + (1 - late_chance) * greatest(life_loss - life_chance * chance * worth, 0)
        )) AS provision
    FROM scenarios
    GROUP BY reporting_date, chance, worth
)
SELECT
    reporting_date AS close_date, sums.chance::DOUBLE AS probability_of_repossession, sums.worth::DOUBLE AS repossession_value,
    sums.accounts, sums.provision, sums.provision / nullif(base.provision, 0) AS ratio_to_base
FROM sums JOIN sums base USING (reporting_date)
WHERE base.chance = 0.6 AND base.worth = 0.2
