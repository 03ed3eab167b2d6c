"""The source tables of one lender, read lazily from a folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.columns import named_exprs
from daybook.operators.skew import find_hot_keys
from daybook.sources import cleaning
from daybook.sources.schemas import (
    RAW_PAYMENTS,
    RAW_TABLES,
    SCHEMAS,
    to_utc_timestamp_schema,
    validate_schema,
)
from daybook.storage import builds
from daybook.storage.files import HadoopFolder
from daybook.storage.tables import Table, Warehouse

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Portfolio:
    """Reader for a folder with one Parquet file or dataset per table, named `<table>.parquet`.

    Raw tables loaded into the folder from CSV extracts take precedence.
    Only the tables that a job uses need to exist.

    The folder may also be the target of a completed build. In that case accounts, payments, write-offs and
    the timeline are read from the build, and all other tables from its original source.
    """

    spark: SparkSession
    source: str

    @cached_property
    def build(self) -> Warehouse | None:
        """The tables of the published build, if the folder has one and no raw payments of its own."""
        return self._builds.tables(self._published) if self._published else None

    @property
    def raw_source(self) -> str:
        return self._published.inputs["source"] if self._published else self.source

    def locations(self, name: str) -> list[str]:
        return Table(self.spark, f"{self.raw_source}/{name}").folders() or [
            f"{self.raw_source}/{name}.parquet"
        ]

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema, without cleaning it."""
        return self.spark.read.schema(to_utc_timestamp_schema(SCHEMAS[name])).parquet(
            *self.locations(name)
        )

    def check_raw_schemas(self) -> None:
        """Validate the raw schemas, since reading with a declared schema fills missing columns with nulls."""
        for name in RAW_TABLES:
            validate_schema(name, self.spark.read.parquet(*self.locations(name)).schema)

    def raw_fingerprints(self) -> list[str]:
        """Return fingerprints that change when a raw table is replaced."""
        return [
            HadoopFolder(self.spark, path).fingerprint()
            for name in RAW_TABLES
            for path in self.locations(name)
        ]

    def typed(self, spec: cleaning.CleaningSpec) -> DataFrame:
        return spec.typed(self.table(spec.table))

    def unreadable(self, spec: cleaning.CleaningSpec) -> DataFrame:
        return spec.unreadable(self.table(spec.table))

    @cached_property
    def accounts(self) -> DataFrame:
        """One typed row per parseable contract."""
        return (
            self.build.table(builds.ACCOUNTS).read()
            if self.build
            else self.typed(cleaning.ACCOUNTS)
        )

    @cached_property
    def payments(self) -> DataFrame:
        """All parseable payment records, including duplicates and corrections."""
        return (
            self.build.table(builds.PAYMENTS).read()
            if self.build
            else self.typed(cleaning.PAYMENTS)
        )

    @cached_property
    def bulk_accounts(self) -> list[int]:
        """IDs of the few accounts that may hold a large share of all payments (hot keys)."""
        return find_hot_keys(
            self.payments if self.build else self.table(RAW_PAYMENTS), "account_id"
        )

    @cached_property
    def write_offs(self) -> DataFrame:
        """The earliest booking per account and write-off status."""
        if self.build:
            return self.build.table(builds.WRITE_OFFS).read()
        return cleaning.get_earliest_bookings(self.typed(cleaning.WRITE_OFFS))

    @cached_property
    def amendments(self) -> DataFrame:
        return cleaning.normalize_amendments(self.table("account_amendments"))

    @cached_property
    def repossessions(self) -> DataFrame:
        return self.table("repossessions").select(
            "*", *named_exprs(resale_cents="bigint(resale_amount * 100)")
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products").select(
            "*", *named_exprs(cash_price_cents="bigint(cash_price * 100)")
        )

    @cached_property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @cached_property
    def _builds(self) -> builds.BuildStore:
        return builds.BuildStore(Warehouse(self.spark, self.source))

    @cached_property
    def _published(self) -> builds.BuildRecord | None:
        return (
            None
            if HadoopFolder(self.spark, self.source).names(f"{RAW_PAYMENTS}*")
            else self._builds.published()
        )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, defaulting to 'unknown'."""
    return _join_dimension_label(df, products, "product_id", "category")


def with_market(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the market of each row's branch, defaulting to 'unknown'."""
    return _join_dimension_label(df, branches, "branch_id", "market")


def _join_dimension_label(
    df: DataFrame, dimension_df: DataFrame, join_key: str, label_column: str
) -> DataFrame:
    """Left join a dimension label without a hint, so Spark broadcasts only if the dimension's files are small enough."""
    return df.join(
        dimension_df.select(join_key, label_column), join_key, "left"
    ).fillna(UNKNOWN, [label_column])
