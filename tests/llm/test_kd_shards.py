from collections import Counter

import pytest

from daybook.llm.kd_shards import fit_tree, with_slots
from tests.llm.corpora import collect_row_counts


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('é', int(pmod(xxhash64(id), 50))) AS text",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN 's' || id % 7 END AS source",
        "CASE id % 101 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE sin(id) END AS score",
        "date_add(DATE '2020-01-01', int(id % 400)) AS day",
    )


def test_shards_are_balanced_despite_source_skew(spark, skewed, tmp_path):
    fit_tree(skewed, ["source", "score", "day"], shards=6).write(
        skewed, str(tmp_path / "shards")
    )
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(6))
    assert max(shard_sizes.values()) < 1.005 * min(shard_sizes.values())
    assert sorted(row.doc_id for row in sharded_df.select("doc_id").collect()) == list(
        range(12_000)
    )


def test_splits_on_widest_dimension_until_target_size(spark):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id", "'' AS text", "id % 40 AS across", "id DIV 40 * 1000 AS down"
    )
    assigned_rows = (
        fit_tree(grid_df, ["across", "down"], target_bytes=400 * 8)
        .assign(grid_df)
        .collect()
    )
    assert all(
        row.shard == 2 * (row.across >= 20) + (row.down >= 20_000)
        for row in assigned_rows
    )


def test_edge_case_rows_get_sizes_and_contiguous_slots(docs, rows):
    actual = collect_row_counts(
        with_slots(fit_tree(docs, ["key", "doc_id"], shards=3).assign(docs)),
        "doc_id",
        "size",
        "shard",
        "slot",
    )
    assert Counter(row[:2] for row in actual.elements()) == Counter(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in rows
    )
    rows_per_shard = Counter(row[2] for row in actual.elements())
    assert sorted(row[2:] for row in actual) == [
        (shard, slot) for shard in range(3) for slot in range(rows_per_shard[shard])
    ]


def test_empty_input_and_fewer_rows_than_shards(docs, no_docs):
    assert (
        with_slots(fit_tree(no_docs, ["doc_id"], shards=3).assign(no_docs)).collect()
        == []
    )
    single_row_df = docs.where("text = 'one'")
    assert [
        row.shard in range(3)
        for row in fit_tree(single_row_df, ["doc_id"], shards=3)
        .assign(single_row_df)
        .collect()
    ] == [True]
    assert [
        row.shard
        for row in fit_tree(single_row_df, ["doc_id"], target_bytes=99)
        .assign(single_row_df)
        .collect()
    ] == [0]
    with pytest.raises(ValueError):
        fit_tree(docs, ["doc_id"])
