"""Expected credit loss (ECL): lifetime default rates, delinquency risk and provisions."""
