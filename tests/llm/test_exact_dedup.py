import hashlib
import re
from collections import Counter, defaultdict

import pytest

from daybook.llm.exact_dedup import Directory, TextIndex, find_exact_duplicates
from tests.llm.corpora import create_documents_df, min_id, collect_row_counts

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_exact_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min_id(ids),
            len(ids),
            doc_id == min_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_directory_doubles_only_when_split_exceeds_global_depth():
    directory = Directory().split({1}).split({3}).split({6})
    assert directory.slots == (2, 2, 2, 2, 12, 13, 7, 7)
    assert directory.split({2}).slots == (4, 4, 5, 5, 12, 13, 7, 7)


@pytest.mark.parametrize("key_bits", [63, 2])
def test_edge_cases_match_brute_force_despite_hash_collisions(
    spark, docs, rows, key_bits
):
    index = TextIndex(spark, bucket_bytes=250_000, key_bits=key_bits).add(docs)
    assert collect_row_counts(
        index.with_groups(docs), *RESULT_COLUMNS
    ) == brute_force_exact_dedup(rows)
    assert index.entries().where("link > 0").isEmpty() == (key_bits == 63)


def test_incremental_add_rewrites_only_affected_buckets(spark, tmp_path):
    initial_rows = [(n, "hot copy" if n % 3 == 0 else f"text {n}") for n in range(900)]
    new_rows = [(-1, "hot\n\ncopy")]
    initial_segments = (
        TextIndex(spark, str(tmp_path), bucket_bytes=5000)
        .add(create_documents_df(spark, initial_rows), batch=0)
        .segments
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=5000)
    index.add(create_documents_df(spark, new_rows), batch=1).add(
        create_documents_df(spark, new_rows), batch=1
    )

    assert (
        len(initial_segments) >= 5
        and len(set(index.segments.items()) - set(initial_segments.items())) == 1
    )
    bucket_sizes = (
        index.entries()
        .groupBy(index.directory.bucket(), "_metadata.file_path")
        .sum("size")
        .collect()
    )
    assert all(
        f"bucket={bucket}/" in path and size <= 5000
        for bucket, path, size in bucket_sizes
    )
    assert collect_row_counts(
        index.with_groups(create_documents_df(spark, initial_rows + new_rows)),
        *RESULT_COLUMNS,
    ) == brute_force_exact_dedup(initial_rows + new_rows)


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
