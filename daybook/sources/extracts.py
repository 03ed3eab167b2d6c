"""Load the source CSV extracts into raw tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from daybook.functions.columns import sql_list, named_exprs
from daybook.operators.layout import get_shuffle_partitions
from daybook.session import default_settings, forced_settings
from daybook.sources.schemas import RAW_TABLES, SCHEMAS
from daybook.storage.files import HadoopFolder
from daybook.storage.scratch import staged
from daybook.storage.tables import Warehouse

# CSV dialect of the extracts: RFC 4180 quoting, no whitespace trimming, microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Approximate extract bytes per task when counting distinct values.
PROFILED_BYTES_PER_TASK = 128 * 2**20


def read_extract(
    spark: SparkSession, folder: str, name: str, line_end: str = "\n"
) -> DataFrame:
    """Read `<name>.csv`, a file or a folder of files, with its declared schema.

    The read fails on any header that does not match the schema and on any malformed record.
    Multiline values make the files unsplittable, so large extracts should be delivered as multiple files.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .options(
            **(CSV_OPTIONS | {"lineSep": line_end}),
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(f"{folder}/{name}.csv")
    )


def load_raw_tables(folder: str, warehouse: Warehouse, line_end: str = "\n") -> None:
    """Overwrite the raw tables, committing only after all three extracts have been read successfully."""
    # This setting controls whether Spark's CSV header validation is case-sensitive.
    with default_settings(warehouse.spark, {"spark.sql.caseSensitive": "true"}):
        drafts = {
            name: warehouse.table(name).draft(
                read_extract(warehouse.spark, folder, name, line_end)
            )
            for name in RAW_TABLES
        }
    for name, draft in drafts.items():
        warehouse.table(name).commit(draft)


def profile_raw_table(folder: str, warehouse: Warehouse, name: str) -> DataFrame:
    """Profile a stored raw table. Most values are distinct, so shuffle partitions scale with extract size."""
    df = warehouse.table(name).read()
    size_bytes = HadoopFolder(warehouse.spark, folder).size(f"{name}.csv")
    num_partitions = max(
        get_shuffle_partitions(df), ceil(size_bytes / PROFILED_BYTES_PER_TASK)
    )
    with forced_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return staged(profile(name, df), "profile")


def profile(name: str, rows: DataFrame) -> DataFrame:
    """Count the rows, nulls, distinct values and characters of each column in a single scan."""
    values_sql = sql_list(f"string(`{column}`)" for column in rows.columns)
    value_counts = (
        rows.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy("position", "value")
        .count()
    )

    def build_summary_sql(position: int) -> str:
        field = rows.schema[position]
        column_filter = f"position = {position}"
        char_count_sql = (
            f"coalesce(sum(count * length(value)) FILTER (WHERE {column_filter}), 0)"
        )
        return f"""struct(
            '{name}' AS table_name,
            '{field.name}' AS column_name,
            coalesce(sum(count) FILTER (WHERE position = 0), 0) AS row_count,
            coalesce(sum(count) FILTER (WHERE {column_filter} AND value IS NULL), 0) AS null_count,
            count(value) FILTER (WHERE {column_filter}) AS distinct_values,
            {char_count_sql if field.dataType == StringType() else "bigint(NULL)"} AS total_characters
        )"""

    summaries_sql = (
        f"array({sql_list(map(build_summary_sql, range(len(rows.columns))))})"
    )
    return value_counts.agg(*named_exprs(summaries=summaries_sql)).selectExpr(
        "inline(summaries)"
    )
