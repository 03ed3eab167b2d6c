import random
from collections import Counter
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.arrays import to_byte_buffer
from daybook.llm.passage_dedup import drop_repeated_passages
from daybook.llm.suffix_sort import SuffixSorter, find_duplicate_windows
from tests.llm.corpora import create_documents_df, generate_text, collect_row_counts


def brute_force_removal_masks(rows, window_size: int) -> list[np.ndarray]:
    """Return a mask of the bytes to remove from each row, using a lookup table of all windows."""
    ranked_docs = [
        (inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs, reverse=True):
        min_rank_by_window.update(
            dict.fromkeys(
                (
                    data[pos : pos + window_size]
                    for pos in range(len(data) - window_size + 1)
                ),
                rank,
            )
        )
    masks = [np.zeros(len(data), bool) for _, data in ranked_docs]
    for (rank, data), mask in zip(ranked_docs, masks):
        for pos in range(len(data) - window_size + 1):
            if min_rank_by_window[data[pos : pos + window_size]] < rank:
                mask[pos : pos + window_size] = True
    return masks


def assert_equals_brute_force(spark, rows, window_size: int, **options) -> None:
    expected = Counter()
    for (doc_id, text), mask in zip(rows, brute_force_removal_masks(rows, window_size)):
        runs = [
            (is_removed, bytes(byte for _, byte in run))
            for is_removed, run in groupby(
                zip(mask, (text or "").encode()), lambda x: x[0]
            )
        ]
        kept_runs = [data for is_removed, data in runs if not is_removed]
        expected[
            doc_id,
            len(runs) - len(kept_runs),
            b"".join(kept_runs),
            "".join(data.decode(errors="ignore") for data in kept_runs),
        ] += 1
    result_df = drop_repeated_passages(
        create_documents_df(spark, rows), window_size, **options
    ).selectExpr("*", "size(removed) AS spans")
    assert (
        collect_row_counts(result_df, "doc_id", "spans", "kept_bytes", "kept_text")
        == expected
    )


@pytest.mark.parametrize("depth", [1, 7, 8, 15, 20])
def test_finds_exactly_the_duplicate_windows_in_sorted_order(depth):
    data = bytes(random.Random(depth).choices(b"\x00\xff", k=3000))
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_group_start = find_duplicate_windows(
        np.frombuffer(data + bytes(7), np.uint8),
        starts,
        np.zeros(len(starts), np.uint64),
        depth,
    )
    duplicates = Counter(
        {
            window: n
            for window, n in Counter(data[pos : pos + depth] for pos in starts).items()
            if n > 1
        }
    )
    assert [data[pos : pos + depth] for pos in suffixes] == sorted(
        duplicates.elements()
    )
    assert [data[pos : pos + depth] for pos in suffixes[is_group_start]] == sorted(
        duplicates
    )


@pytest.mark.parametrize("depth", [1, 2, 9, 16, 17, 50, 300])
@pytest.mark.parametrize("singly", [False, True])
def test_packed_runs_match_brute_force_at_any_depth(depth, singly):
    rng = random.Random(depth)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(0, 2 * depth))) for _ in range(20)
    ] + ["a" * 3 * depth]
    rows = [
        (rng.randint(0, 30), "".join(rng.choices(fragments, k=rng.randint(0, 4))))
        for _ in range(40)
    ]
    sorter = SuffixSorter(depth)
    keys = {
        "id_key": np.array([doc_id for doc_id, _ in rows]),
        "text_key": np.arange(len(rows)),
    }
    runs = sorter.runs(
        *to_byte_buffer(pa.array([text for _, text in rows])), keys, 0, 1
    )
    spans, _ = sorter.sifted(
        sorter.unpacked(sorter.packed(sorter.singled_out(runs) if singly else runs))
    )
    actual = {
        (span["text_key"], pos)
        for span in spans
        for pos in range(span["start"], span["end"])
    }
    assert actual == {
        (row_index, pos)
        for row_index, mask in enumerate(brute_force_removal_masks(rows, depth))
        for pos in np.flatnonzero(mask)
    }


def test_edge_cases_length_threshold_and_split_multibyte_characters(spark, rows):
    passage = "".join(random.Random(3).choices("abcdefgh", k=150))
    texts = [
        passage,
        f"1{passage[:49]}2",
        f"3{passage[50:100]}4",
        passage[100:125],
        passage[125:],
        f"é{'q' * 50}é",
        f"©{'q' * 50}è",
    ]
    assert_equals_brute_force(spark, rows + list(enumerate(texts, start=1000)), 50)


def test_skew_handling_matches_brute_force_for_frequent_passage(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 12)
    rows = [
        (doc_id, f"{generate_text(rng, 4)} {passage} {generate_text(rng, 4)}")
        for doc_id in range(300)
    ]
    assert_equals_brute_force(
        spark, rows, 30, rounds=1, hot_runs=20, bucket_bytes=60_000
    )


def test_empty_input(spark):
    assert_equals_brute_force(spark, [], 50)
