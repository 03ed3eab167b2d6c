"""The document table schema and helpers shared by all operators.

A document table has an integer `doc_id` and a string `text`. Null text is treated as empty. Ids may be
duplicated or null: a row is identified by its id and text together, and null ids sort last.
Additional columns are passed through regardless of name, except that an operator's output
replaces an input column of the same name.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs

TEXT = "coalesce(text, '')"

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

ROW_KEY = {
    "id_key": f"coalesce(bigint(doc_id), {2**63 - 1}L)",
    "text_key": f"xxhash64({TEXT}, doc_id IS NULL)",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only A-Z. Pure ASCII text uses `lower`, which is equivalent to `translate` but much faster."""
    translate_expr = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(length({text}) = octet_length({text}), lower({text}), {translate_expr})"


def let(body: str, **bindings: str) -> str:
    """Wrap a SQL expression in let-bindings. Each is evaluated once per row and may reference earlier bindings.

    Without this, Spark may inline an earlier column into a lambda and re-evaluate it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def pack_input_columns(rows: DataFrame, **exprs: str) -> DataFrame:
    """Select the given expressions, packing all input columns into the `carried` struct to avoid name collisions."""
    return rows.select(F.struct("*").alias("carried"), *named_exprs(**exprs))


def unpack_input_columns(rows: DataFrame, **output_exprs: str) -> DataFrame:
    """Restore the columns packed by `pack_input_columns` and append the outputs, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in output_exprs
    ]
    return rows.select(
        *(F.col("carried")[name].alias(name) for name in passthrough_cols),
        *named_exprs(**output_exprs),
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
