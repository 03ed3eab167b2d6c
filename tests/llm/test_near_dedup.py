import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.components import connected_components
from daybook.llm.minhash import MinHash
from daybook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    mutate_text,
    create_documents_df,
    ascii_lower,
    generate_text,
    min_id,
    collect_row_counts,
    split_words,
)


def get_shingles(text: str | None, shingle_size: int) -> set:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(rows, shingle_size: int) -> list[set[int]]:
    """Return the row indices in each row's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def assert_equals_brute_force(spark, rows, **options) -> None:
    component_ids = [
        min_id([rows[member][0] for member in component])
        for component in brute_force_components(rows, 2)
    ]
    expected = Counter(
        (doc_id, len(get_shingles(text, 2)), component_id, doc_id == component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=2), **options
    )
    assert (
        collect_row_counts(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_edge_cases_and_pairs_at_similarity_threshold(spark, rows):
    boundary_texts = [
        " ".join(f"w{pair}-{n}" for n in range(num_words))
        for pair in range(100)
        for num_words in (4, 5, 6)
    ]
    assert_equals_brute_force(spark, rows + list(enumerate(boundary_texts, start=1000)))


def test_large_sparse_cluster_preserves_edges_across_blocks(spark):
    rng = random.Random(5)
    original = generate_text(rng, 100)
    variants = [mutate_text(rng, original, rng.randint(1, 9)) for _ in range(150)]
    texts = variants + [
        mutate_text(rng, variant, rng.randint(4, 6)) for variant in variants
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), block_members=16)


def test_keeps_exactly_one_row_per_component(docs, rows):
    distinct_rows = list(dict.fromkeys(rows))
    components = {
        frozenset(component) for component in brute_force_components(distinct_rows, 5)
    }
    expected = Counter(
        (min_id([distinct_rows[member][0] for member in component]),)
        for component in components
    )
    assert collect_row_counts(drop_near_duplicates(docs), "doc_id") == expected


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_are_unbiased_and_match_sql(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for shift, similarity in ((0, 1), (10, 0.8), (30, 0.5), (90, 0)):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + 90))
            for pair in range(200)
            for start in (0, shift)
        ]
        signatures = minhash.signatures(
            minhash.minima(*minhash.shingle_sets(pa.array(texts)))
        )
        estimates = [
            minhash.estimates(left, right[None])[0]
            for left, right in zip(signatures[::2], signatures[1::2])
        ]
        assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert signatures[0].nbytes == 32 * bits
    pair_df = spark.createDataFrame(
        pa.table({"one": [signatures[0]], "other": [signatures[1]]})
    )
    assert pair_df.selectExpr(minhash.estimate_formula("one", "other")).first()[
        0
    ] == pytest.approx(estimates[0])


def test_connected_components_of_shuffled_chain_and_star_graph(spark, tmp_path):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), str(tmp_path)
    ).collect()
    assert dict(actual) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    ) | {601: 600}


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
