"""Data quality checks for raw rows that a build would drop or that would distort its models."""

from functools import reduce

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs, sql_string_list
from daybook.functions.days import utc_day
from daybook.operators.layout import compiled_apart
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.sources import cleaning
from daybook.sources.portfolio import Portfolio
from daybook.sources.schemas import (
    LOSS_STATUSES,
    RAW_ACCOUNTS,
    RAW_PAYMENTS,
    RAW_WRITE_OFFS,
)

UNREADABLE = "unreadable"
_UNKNOWN_ACCOUNT_CONDITION = "account_id IS NOT NULL AND is_known IS NULL"
_JSON_TIMESTAMP_OPTIONS = (
    "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
)


def _any_null_sql(*columns: str) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


# Violation conditions for parseable rows. A condition that evaluates to null is not a violation.
RULES = {
    RAW_ACCOUNTS: {
        "missing_value": _any_null_sql("account_id", *cleaning.ACCOUNTS.values),
        "nothing_financed": "price_cents <= down_payment_cents",
        "rate_not_positive": "rate_cents <= 0",
        "fractional_days": "included_centidays % 100 <> 0",
    },
    RAW_PAYMENTS: {
        "missing_value": _any_null_sql("account_id", *cleaning.PAYMENTS.values),
        "amount_not_positive": "amount_cents <= 0",
        "before_registration": f"{utc_day('paid_at')} < registration_day",
        "unknown_account": _UNKNOWN_ACCOUNT_CONDITION,
    },
    RAW_WRITE_OFFS: {
        "missing_value": _any_null_sql(
            "account_id", "write_off_status", *cleaning.WRITE_OFFS.values
        ),
        "unknown_status": f"write_off_status NOT IN ({sql_string_list(LOSS_STATUSES)})",
        "unknown_account": _UNKNOWN_ACCOUNT_CONDITION,
    },
}


def failing_rows(portfolio: Portfolio) -> DataFrame:
    """Return one row per raw row and violated rule, with the raw values as JSON."""
    return reduce(
        DataFrame.unionByName,
        (_find_table_failing_rows(portfolio, spec) for spec in cleaning.CLEANING_SPECS),
    )


def count_rule_violations(portfolio: Portfolio, failing_df: DataFrame) -> DataFrame:
    """Count the failing rows for each rule, including rules with no violations."""
    checks = (
        portfolio.table(table)
        .agg(*named_exprs(table_rows="count(*)"))
        .select(
            "*",
            *named_exprs(
                table_name=f"'{table}'",
                rule_name=f"explode(array({sql_string_list([UNREADABLE, *rules])}))",
            ),
        )
        for table, rules in RULES.items()
    )
    join_keys = ["table_name", "rule_name"]
    return (
        reduce(DataFrame.unionByName, checks)
        .join(failing_df.groupBy(*join_keys).count(), join_keys, "left")
        .select(
            *join_keys, *named_exprs(failing_rows="coalesce(count, 0)"), "table_rows"
        )
    )


def _find_table_failing_rows(
    portfolio: Portfolio, spec: cleaning.CleaningSpec
) -> DataFrame:
    raw_df = portfolio.table(spec.table)
    parsed_df = compiled_apart(
        raw_df.select("*", *named_exprs(is_readable=spec.readable, **spec.values))
    )
    if spec.table != RAW_ACCOUNTS:
        lookup_columns = named_exprs(
            is_known="true", registration_day=utc_day("registered_at")
        )
        accounts = portfolio.accounts.select("account_id", *lookup_columns)
        parsed_df = salted_join(
            parsed_df,
            accounts,
            "account_id",
            find_hot_keys(raw_df, "account_id"),
            "left",
        )
    violations_sql = sql_list(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in RULES[spec.table].items()
    )
    return (
        parsed_df.select(
            "*",
            *named_exprs(
                broken=f"IF(is_readable, concat_ws(',', {violations_sql}), '{UNREADABLE}')"
            ),
        )
        .select(
            "*",
            *named_exprs(
                table_name=f"'{spec.table}'",
                rule_name="explode(split(nullif(broken, ''), ','))",
            ),
        )
        .select(
            "table_name",
            "rule_name",
            *named_exprs(
                raw_row=f"to_json(struct({sql_list(raw_df.columns)}), {_JSON_TIMESTAMP_OPTIONS})"
            ),
        )
    )
