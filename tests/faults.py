"""Fault injection for simulating realistic write failures."""

from pyspark.sql import DataFrame

from daybook.storage import tables
from daybook.storage.files import write_parquet

FAILURE_MESSAGE = "stopped for the test"


def inject_write_failure(
    monkeypatch, table_name: str, fail_on_attempt: int = 1
) -> None:
    """Fail the given write attempt on a table after all data files are written but before the commit."""
    written_paths = []

    def failing_write(df: DataFrame, path: str, *args, **kwargs) -> None:
        write_parquet(df, path, *args, **kwargs)
        if f"/{table_name}/data/" in path:
            written_paths.append(path)
            if len(written_paths) == fail_on_attempt:
                raise OSError(FAILURE_MESSAGE)

    monkeypatch.setattr(tables, "write_parquet", failing_write)
