"""Turning SQL formulas into named columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**formulas: str) -> list[Column]:
    """One column per keyword. Within a `select`, a formula may use the names before it."""
    return [F.expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def double(value: float) -> str:
    """A DOUBLE literal. Bare, SQL would read 0.1 as a decimal."""
    return f"{float(value)!r}D"


def sql_list(terms: Iterable[object]) -> str:
    """A comma-separated list of column names, formulas or numbers."""
    return ", ".join(map(str, terms))


def sql_string_list(words: Iterable[str]) -> str:
    """A comma-separated list of string literals, for plain words defined in code."""
    return sql_list(f"'{word}'" for word in words)
