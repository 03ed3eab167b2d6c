"""The reporting calendar."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.columns import named_exprs
from daybook.functions.days import midnight, utc_day

# Each day is reported as of 00:00 UTC, so a payment appears on the day after it was made.
REPORTING_DAY_OF_PAYMENT = f"({utc_day('paid_at')} + 1)"


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of epoch days; empty when `last_day` is before `first_day`."""

    first_day: int = 0
    last_day: int = -1

    @classmethod
    def of(cls, daily_payments: DataFrame) -> "Calendar":
        """Build a calendar from the day of the first payment through the reporting `day` of the last."""
        first_day, last_day = daily_payments.selectExpr(
            "min(day) - 1", "max(day)"
        ).collect()[0]
        return cls() if first_day is None else cls(first_day, last_day)

    @classmethod
    def of_payments(cls, payments: DataFrame) -> "Calendar":
        return cls.of(payments.select(*named_exprs(day=REPORTING_DAY_OF_PAYMENT)))

    @property
    def days(self) -> range:
        return range(self.first_day, self.last_day + 1)

    def without_last(self, num_days: int) -> "Calendar":
        """Return the calendar with its last `num_days` days removed."""
        return Calendar(self.first_day, self.last_day - num_days)

    def spanning(self, other: "Calendar") -> "Calendar":
        """Return the shortest calendar that covers both calendars."""
        if not (self.days and other.days):
            return self if self.days else other
        return Calendar(
            min(self.first_day, other.first_day), max(self.last_day, other.last_day)
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a date spine: one row per day, with its UTC midnight as `reporting_date`."""
        days = spark.range(self.days.start, self.days.stop, numPartitions=1)
        return days.select(*named_exprs(reporting_date=midnight("id")))
