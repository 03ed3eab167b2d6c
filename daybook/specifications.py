"""Reference implementations of the jobs in plain DuckDB SQL.

Each package has a `sql` folder with one file per result. The queries are deliberately naive, for example
joining every account with every day, so they share no optimizations with the Spark jobs that are
tested against them. A query can read source tables and reference other queries by file name.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> Collection[str]:
    return statements().keys()


@cache
def lineage(name: str) -> tuple[str, ...]:
    """Return the names of a query's transitive dependencies in topological order, followed by its own."""
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", statements()[name])
        if table in names()
    ]
    return (
        *dict.fromkeys(
            step for dependency in dependencies for step in lineage(dependency)
        ),
        name,
    )


def build_cte_clause(name: str) -> str:
    """Build a WITH clause that defines a query and all its dependencies."""
    return "WITH " + ",\n".join(
        f"{step} AS MATERIALIZED (\n{statements()[step]})" for step in lineage(name)
    )


def build_standalone_sql(name: str) -> str:
    """Build a single query that depends only on the source tables."""
    return f"{build_cte_clause(name)}\nSELECT * FROM {name}"
