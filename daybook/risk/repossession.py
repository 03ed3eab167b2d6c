"""Recoveries from repossessing and reselling the devices of defaulted accounts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.columns import double, named_exprs
from daybook.functions.numbers import safe_divide


@dataclass(frozen=True)
class RepossessionAssumptions:
    """The assumed probability of repossessing a device, and its resale value as a fraction of its price."""

    probability: float = 0.6
    value: float = 0.2

    @property
    def formulas(self) -> dict[str, str]:
        return {
            "probability_of_repossession": double(self.probability),
            "repossession_value": double(self.value),
        }

    def as_table(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(*named_exprs(**self.formulas))


def estimate_repossession_rates(
    defaulted: DataFrame, repossessions: DataFrame, by: str
) -> DataFrame:
    """Estimate repossession probability and value from defaulted accounts, per group and overall (null group)."""
    resale_totals = repossessions.groupBy("account_id").agg(
        *named_exprs(sold="count(resale_cents)", resale_cents="sum(resale_cents)")
    )
    price_filter = "FILTER (WHERE price_cents > 0)"
    return (
        defaulted.join(resale_totals, "account_id", "left")
        .select(by, "price_cents", "sold", "resale_cents")
        .rollup(by)
        .agg(
            *named_exprs(
                defaulted_accounts="count(*)",
                repossessed_accounts="count(sold)",
                probability_of_repossession=safe_divide("count(sold)", "count(*)"),
                sold_units=f"coalesce(sum(sold) {price_filter}, 0)",
                repossession_value=safe_divide(
                    f"sum(resale_cents) {price_filter}",
                    f"sum(sold * price_cents) {price_filter}",
                ),
            )
        )
        .where("defaulted_accounts > 0")
    )
