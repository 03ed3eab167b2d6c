"""Declared schemas of the source tables.

Typed timestamps are stored without a time zone and interpreted as UTC. In the three raw extracts,
the lender's own columns still hold the unparsed text from the source CSV files.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RAW_ACCOUNTS = "raw_accounts"
RAW_PAYMENTS = "raw_payments"
RAW_WRITE_OFFS = "raw_write_offs"
RAW_TABLES = (RAW_ACCOUNTS, RAW_PAYMENTS, RAW_WRITE_OFFS)

# Write-off statuses that book a loss: the device was repossessed or the debt was written off.
LOSS_STATUSES = ("DETACHED", "WRITTEN_OFF")

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(14, 2)


class SchemaMismatchError(ValueError):
    """Raised when a source table does not match its declared schema."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    RAW_ACCOUNTS: _schema(
        account_id=_ID,
        registration_date=_TEXT,
        unlock_price=_TEXT,
        down_payment=_TEXT,
        down_payment_days_included=_TEXT,
        daily_rate=_TEXT,
        product_id=_ID,
        branch_id=_ID,
    ),
    RAW_PAYMENTS: _schema(
        payment_id=_ID,
        account_id=_ID,
        down_payment=_TEXT,
        payment_effective_date=_TEXT,
        amount=_TEXT,
        channel=_TEXT,
        memo=_TEXT,
        received_at=_TIME,
    ),
    RAW_WRITE_OFFS: _schema(
        account_id=_ID,
        write_off_status=_TEXT,
        changed_date=_TEXT,
        remark=_TEXT,
        received_at=_TIME,
    ),
    "account_amendments": _schema(
        amendment_id=_ID,
        account_id=_ID,
        changed_at=_TIME,
        is_deleted=BooleanType(),
        registration_date=_TIME,
        unlock_price=_AMOUNT,
        down_payment=_AMOUNT,
        down_payment_days_included=_AMOUNT,
        daily_rate=_AMOUNT,
        received_at=_TIME,
    ),
    "repossessions": _schema(
        repossession_id=_ID,
        account_id=_ID,
        repossessed_at=_TIME,
        unit_grade=_TEXT,
        resale_amount=_AMOUNT,
    ),
    "products": _schema(
        product_id=_ID, product_name=_TEXT, category=_TEXT, cash_price=_AMOUNT
    ),
    "branches": _schema(branch_id=_ID, branch_name=_TEXT, market=_TEXT),
}


def to_utc_timestamp_schema(schema: StructType) -> StructType:
    """Return a schema that reads Parquet NTZ timestamps as UTC, regardless of the session time zone."""
    return _schema(
        **{
            field.name: TimestampType() if field.dataType == _TIME else field.dataType
            for field in schema
        }
    )


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString()
        for field in to_utc_timestamp_schema(actual_schema)
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in to_utc_timestamp_schema(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
