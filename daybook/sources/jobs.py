"""Jobs that clean and validate the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import cleaning, extracts, quality
from daybook.sources.portfolio import Portfolio
from daybook.sources.schemas import RAW_TABLES
from daybook.storage.tables import Warehouse


def load_extracts(
    spark: SparkSession, source: str, target: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Overwrite the three raw tables with the CSV extracts in a folder, and profile their columns.

    The target can then be used as the source for other jobs.
    """
    warehouse = Warehouse(spark, target)
    extracts.load_raw_tables(source, warehouse, line_end)
    return reduce(
        DataFrame.unionByName,
        (extracts.profile_raw_table(source, warehouse, name) for name in RAW_TABLES),
    )


def cleaned_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return typed contract terms. Unparseable rows are quarantined."""
    return cleaning.format_accounts(
        _quarantine_unparseable_rows(spark, source, target, cleaning.ACCOUNTS).accounts
    )


def cleaned_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return typed payments, including duplicates. Unparseable rows are quarantined."""
    return cleaning.format_payments(
        _quarantine_unparseable_rows(spark, source, target, cleaning.PAYMENTS).payments
    )


def cleaned_write_offs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the earliest booking per account and status. Rows with an unparseable date are quarantined."""
    return cleaning.format_write_offs(
        _quarantine_unparseable_rows(
            spark, source, target, cleaning.WRITE_OFFS
        ).write_offs
    )


def source_quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the raw rows that violate each quality rule. The rows are saved to `failing_rows` for review."""
    portfolio = Portfolio(spark, source)
    failing_df = Warehouse(spark, target).publish(
        "failing_rows", quality.failing_rows(portfolio)
    )
    return quality.count_rule_violations(portfolio, failing_df)


def _quarantine_unparseable_rows(
    spark: SparkSession, source: str, target: str | None, spec: cleaning.CleaningSpec
) -> Portfolio:
    portfolio = Portfolio(spark, source)
    Warehouse(spark, target).quarantine(spec.table).replace(portfolio.unreadable(spec))
    return portfolio
