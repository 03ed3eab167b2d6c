from pathlib import Path

import pytest

from daybook.session import default_settings
from daybook.storage import files, scratch
from tests.faults import FAILURE_MESSAGE, inject_write_failure


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(id, value)"
    ).coalesce(1)


def read_sorted_rows(table) -> list[tuple]:
    return sorted((row.id, row.value) for row in table.read().collect())


def test_failed_write_preserves_previous_version(table, pairs, monkeypatch):
    table.replace(pairs((1, "old")))
    inject_write_failure(monkeypatch, "pairs")
    with pytest.raises(OSError, match=FAILURE_MESSAGE):
        table.replace(pairs((1, "lost")))
    assert read_sorted_rows(table) == [(1, "old")]
    assert read_sorted_rows(table.replace(pairs((2, "new")))) == [(2, "new")]


def test_table_is_not_created_when_write_task_fails(spark, table):
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        table.replace(
            spark.range(100, numPartitions=4).where(
                f"id < 99 OR raise_error('{FAILURE_MESSAGE}')"
            )
        )
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_snapshot_isolated(table, pairs):
    snapshot_df = table.replace(pairs((1, "old"))).read()
    table.replace(pairs((1, "new")))
    assert snapshot_df.first().value == "old"


def test_append_is_idempotent_per_batch_id(table, pairs):
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again"), (0, "older")]:
        table.append(pairs((batch_id, value)), batch=batch_id)
    assert read_sorted_rows(table) == [(0, "a"), (1, "b")]


def test_replace_partitions_does_not_rewrite_other_partitions(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")), partition_by="id")
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(pairs((1, "outside"), (2, "new")), [2, 3])
    table.replace_partitions(pairs((2, "new")), [2, 3])
    assert read_sorted_rows(table) == [(1, "a"), (2, "new")]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_cleanup_removes_only_obsolete_files_from_current_run(
    table, pairs, monkeypatch
):
    (previous_run_folder,) = table.replace(pairs((0, "earlier"))).folders()
    monkeypatch.setattr(files, "_MADE_IN_THIS_RUN", set())
    table.replace(pairs((1, "a"), (2, "b")), partition_by="id")
    inject_write_failure(monkeypatch, "pairs")
    with pytest.raises(OSError, match=FAILURE_MESSAGE):
        table.replace_partitions(pairs((2, "lost")), [2])
    table.replace_partitions(pairs((2, "new")), [2])
    pending_write = table.draft(pairs((3, "next")))

    assert table.tidy() == [previous_run_folder]
    remaining_folders = {
        str(path.parent) for path in Path(table.path).rglob("*.parquet")
    }
    assert remaining_folders == {
        previous_run_folder,
        *table.folders(),
        f"{table.path}/data/{pending_write.folders[0]}",
    }
    assert sorted(
        path.stem[-1] for path in Path(table.path).glob("commits/*.json")
    ) == ["1", "3"]
    assert read_sorted_rows(table) == [(1, "a"), (2, "new")]


def test_empty_partitioned_table_preserves_columns(table, pairs):
    stored_df = table.replace(
        pairs((1, "a")).where("false"), partition_by="value"
    ).read()
    assert (stored_df.columns, stored_df.count()) == (["id", "value"], 0)


def test_rows_are_staged_in_shared_checkpoint_folder(spark, pairs):
    root = scratch.get_shared_root(spark).removeprefix("file:")
    assert all(
        root in path for path in scratch.staged(pairs((1, "a")), "pairs").inputFiles()
    )


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_write_style_does_not_affect_other_writes(spark, table):
    config_key = "spark.sql.shuffle.partitions"
    df = spark.range(100).repartition("id")
    style = files.WriteStyle(
        {"compression": "gzip"},
        {config_key: "3", "spark.sql.adaptive.enabled": "false"},
    )
    assert [
        ".gz." in path for path in table.styled(style).replace(df).read().inputFiles()
    ] == 3 * [True]
    assert spark.conf.get(config_key) == "8"
    assert not any(".gz." in path for path in table.replace(df).read().inputFiles())
