"""Near-duplicate document detection using b-bit MinHash.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band key are candidates.
Candidate pairs are prefiltered by a popcount-based estimate from their packed signatures, and become edges only
if their exact Jaccard similarity meets the threshold. Duplicate groups are the graph's connected components.

A skewed bucket may hold a third of the corpus, so its pairs are never materialized. Each member is first
compared only with the bucket's pivot (its minimum node), which connects most groups. That leaves the buckets
whose non-pivot members span several components. These are split into blocks, and each task compares two blocks,
skipping pairs that are already connected. Every candidate is covered, and no task holds more than two blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    chunk_slices,
)
from daybook.llm.components import connected_components
from daybook.llm.documents import (
    ROW_KEY,
    TEXT,
    pack_input_columns,
    unpack_input_columns,
)
from daybook.llm.execution import limit_arrow_batch_size, lookup_join, materialize
from daybook.llm.minhash import BAND_NUMBERS, JaccardVerifier, MinHash
from daybook.storage.scratch import temporary_folder

# Approximate number of members per block. Every SHINGLES_PER_MEMBER shingles in a member count as one extra member.
MAX_BLOCK_MEMBERS = 512
SHINGLES_PER_MEMBER = 2048

_CHUNK_BYTES = 2**20

_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, bands: array<long>>"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the document has that id).

    A pair exactly at the threshold is missed with a probability of about one in a million, and more similar pairs
    far less often; there are no false positives. A text that is null or has no words matches nothing. Duplicate
    rows get the same result, and rows that share only their id are separate documents. `component_id` is null
    only if every id in the group is null. Empty input gives an empty result.
    """
    return unpack_input_columns(
        pack_input_columns(docs, **ROW_KEY).join(
            _find_duplicate_groups(docs, minhash, block_members), list(ROW_KEY)
        ),
        n_shingles="n_shingles",
        component_id="first.doc_id",
        kept="carried.doc_id <=> first.doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Keep exactly one row with the smallest id per `find_near_duplicates` group, even if rows are duplicated."""
    representatives = _find_duplicate_groups(docs, minhash, block_members).where(
        " AND ".join(f"{key} = first.{key}" for key in ROW_KEY)
    )
    return unpack_input_columns(
        pack_input_columns(docs, **ROW_KEY)
        .dropDuplicates(list(ROW_KEY))
        .join(representatives, list(ROW_KEY))
    )


def _find_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_members: int
) -> DataFrame:
    """Return each row key with its `n_shingles` and `first`, the key and id of its group's representative row."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*named_exprs(doc_id="bigint(doc_id)", **ROW_KEY, text=TEXT))
    with temporary_folder(docs.sparkSession, "near_dedup") as scratch_dir:
        sketches = materialize(
            _compute_sketches(texts, minhash), "sketches", scratch_dir
        )
        node_aggs = named_exprs(
            node="min(node)", first=f"min(struct({sql_list(ROW_KEY)}, doc_id))"
        )
        nodes = materialize(
            sketches.groupBy("digest").agg(*node_aggs), "nodes", scratch_dir
        )
        members = materialize(
            _bucket_members(sketches.join(nodes, "node", "left_semi")),
            "members",
            scratch_dir,
        )
        candidates = sketches.join(members.select("node").distinct(), "node")
        shingle_sets = materialize(
            _with_shingles(candidates, texts, minhash), "sets", scratch_dir
        )

        non_pivot_members = members.where("node <> pivot")
        components = connected_components(
            _find_pivot_edges(non_pivot_members, shingle_sets, minhash), scratch_dir
        )
        block_edges = _find_block_edges(
            _with_component(non_pivot_members, components),
            shingle_sets,
            minhash,
            block_members,
        )
        components = connected_components(
            components.unionByName(block_edges), scratch_dir
        )

        labeled_nodes = _with_component(nodes, components)
        representatives = labeled_nodes.groupBy("component").agg(
            *named_exprs(first="min(first)")
        )
        digest_lookup = lookup_join(
            labeled_nodes.select("digest", "component"), representatives, "component"
        )
        row_digests = sketches.select(*ROW_KEY, "n_shingles", "digest").distinct()
        return materialize(
            lookup_join(row_digests, digest_lookup, "digest").drop(
                "digest", "component"
            ),
            "near_duplicate_groups",
        )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute a unique `node` id and a sketch per row. Empty shingle sets use the row key as their `digest`."""

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes, offsets in _iter_shingle_set_chunks(batches, minhash):
            minima = minhash.minima(hashes, offsets)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            fields = [
                np.diff(offsets),
                digests,
                _matrix_to_list_array(minhash.signatures(minima)),
                _matrix_to_list_array(minhash.band_keys(minima)),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["n_shingles", "digest", "signature", "bands"]
            )

    return (
        texts.select("doc_id", *ROW_KEY, sketch_udf("text").alias("sketch"))
        .select(
            "doc_id",
            *ROW_KEY,
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
        .withColumn(
            "digest",
            F.expr(
                f"IF(n_shingles > 0, digest, binary(concat_ws(' ', {sql_list(ROW_KEY)})))"
            ),
        )
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every non-singleton LSH `bucket`, with the bucket's minimum node as `pivot`."""
    members = sketches.where("n_shingles > 0").select(
        "node",
        *named_exprs(
            weight=f"1 + n_shingles DIV {SHINGLES_PER_MEMBER}", bucket="explode(bands)"
        ),
    )
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(*named_exprs(pivot="min(node)", size="count(*)"))
        .where("size > 1")
    )
    return lookup_join(members, candidate_buckets.drop("size"), "bucket")


def _with_shingles(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute full shingle sets for the candidates only, since the sets are larger than their texts."""

    @F.arrow_udf("binary")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            to_binary_array(hashes, offsets)
            for hashes, offsets in _iter_shingle_set_chunks(batches, minhash)
        )

    sketches_with_text = (
        texts.drop("doc_id").dropDuplicates(list(ROW_KEY)).join(sketches, list(ROW_KEY))
    )
    return sketches_with_text.select(
        "node", "signature", "bands", shingles_udf("text").alias("shingles")
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    is_similar = JaccardVerifier(minhash.threshold)

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, _unpack_shingle_sets(left), _unpack_shingle_sets(right)),
            pa.bool_(),
        )

    def with_endpoint_columns(pairs: DataFrame, column: str) -> DataFrame:
        for endpoint in ("node", "pivot"):
            pairs = pairs.join(
                shingle_sets.select(
                    *named_exprs(**{endpoint: "node", f"{endpoint}_{column}": column})
                ),
                endpoint,
            )
        return pairs

    pairs = with_endpoint_columns(
        members.select("node", "pivot").distinct(), "signature"
    )
    estimate_expr = minhash.estimate_formula("node_signature", "pivot_signature")
    prefiltered_pairs = pairs.where(
        F.expr(estimate_expr) >= minhash.least_estimate
    ).select("node", "pivot")
    return (
        with_endpoint_columns(prefiltered_pairs, "shingles")
        .where(is_similar_udf("node_shingles", "pivot_shingles"))
        .select("node", "pivot")
    )


def _find_block_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash, block_members: int
) -> DataFrame:
    """Find edges between components that share a bucket.

    When a bucket needs several blocks, the last ones are reserved for its largest component. These are not
    compared with each other, so a bucket with one huge component and a few outliers takes linear time.
    """
    hash_expr = "xxhash64(node)"
    main_block_expr = f"mixed_blocks + pmod({hash_expr}, blocks - mixed_blocks)"
    block_expr = f"IF(component = main AND blocks > mixed_blocks, {main_block_expr}, pmod({hash_expr}, mixed_blocks))"
    tiles = (
        lookup_join(members, _find_unresolved_buckets(members, block_members), "bucket")
        .select(
            "*",
            *named_exprs(
                block=block_expr,
                partners="IF(block < mixed_blocks, blocks, mixed_blocks)",
            ),
        )
        .select("bucket", "node", "component", "block", "partners")
        .join(shingle_sets, "node")
        .select("*", *named_exprs(partner="explode(sequence(0, partners - 1))"))
        .select(
            "*",
            *named_exprs(low="least(block, partner)", high="greatest(block, partner)"),
        )
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, minhash), "node long, component long"
    )


def _find_unresolved_buckets(members: DataFrame, block_members: int) -> DataFrame:
    """Find buckets that span several components, deduplicated by membership in favor of the earliest band."""
    member_aggs = {
        "weight": "sum(weight)",
        "least": "min(least)",
        "roster": "bit_xor(roster)",
    }
    block_count_exprs = {
        "mixed_blocks": f"ceil((weight - main.weight) / {block_members})",
        "blocks": f"IF(weight <= {block_members}, 1, mixed_blocks + ceil(main.weight / {block_members}))",
    }
    return (
        members.select("*", *named_exprs(least="node", roster="xxhash64(node)"))
        .groupBy("bucket", "component")
        .agg(*named_exprs(**member_aggs))
        .groupBy("bucket")
        .agg(
            *named_exprs(
                main="max(struct(weight, component))",
                components="count(*)",
                **member_aggs,
            )
        )
        .where("components > 1")
        .groupBy("main", *member_aggs)
        .agg(*named_exprs(bucket=f"min_by(bucket, pmod(bucket, {BAND_NUMBERS}))"))
        .select(
            "bucket",
            *named_exprs(**block_count_exprs),
            F.col("main.component").alias("main"),
        )
    )


def _find_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a spanning forest of the similarity edges between two blocks, or within a single block."""
    tile = tile.sort_by("block")
    components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = _list_array_to_matrix(tile["signature"])
    shingle_sets = _unpack_shingle_sets(tile["shingles"].combine_chunks())
    earlier_bands = _list_array_to_matrix(tile["bands"])[
        :, : tile["bucket"][0].as_py() % BAND_NUMBERS
    ]
    low_end = np.searchsorted(blocks, tile["low"][0].as_py(), side="right")
    high_start = np.searchsorted(blocks, tile["high"][0].as_py())
    is_similar = JaccardVerifier(minhash.threshold)
    min_estimate = minhash.least_estimate

    labels, edges = components.copy(), []
    for i in range(low_end):
        start = max(i + 1, high_start)
        candidates = start + np.flatnonzero(labels[start:] != labels[i])
        candidates = candidates[
            minhash.estimates(signatures[i], signatures[candidates]) >= min_estimate
        ]
        # Compare each pair only in the first band it shares.
        for j in candidates[
            ~(earlier_bands[candidates] == earlier_bands[i]).any(axis=1)
        ].tolist():
            if labels[j] != labels[i] and is_similar(shingle_sets[i], shingle_sets[j]):
                labels[labels == labels[j]] = labels[i]
                edges.append((components[i], components[j]))
    return pa.table(
        dict(zip(["node", "component"], np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _iter_shingle_set_chunks(
    batches: Iterable[pa.Array], minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in batches:
        for row_slice in chunk_slices(to_byte_buffer(texts)[1], _CHUNK_BYTES):
            yield minhash.shingle_sets(texts[row_slice])


def _unpack_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(shingles)
    hashes = np.require(data.view(np.uint64), requirements="A")
    return [hashes[start:end] for start, end in pairwise((offsets // 8).tolist())]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _list_array_to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
