"""Exact substring deduplication: remove passages found in an earlier document, using a depth-limited suffix sort.

The shuffle is the sort's first pass: it partitions suffixes by their leading digit (see `suffix_sort`).
Each batch is also sorted and deduplicated map-side, so even a passage found in a third of the documents is
shuffled only once per batch. Bytes are compared to the full depth, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.llm.arrays import to_byte_buffer, run_start_mask
from daybook.llm.documents import (
    ROW_KEY,
    TEXT,
    pack_input_columns,
    let,
    unpack_input_columns,
    total_text_bytes,
)
from daybook.llm.execution import limit_arrow_batch_size, materialize
from daybook.llm.suffix_sort import SPAN_DTYPE, SuffixSorter
from daybook.operators.layout import get_shuffle_partitions
from daybook.storage.scratch import temporary_folder

MIN_PASSAGE_BYTES = 50
ROUNDS = 2

# Memory budget for the runs of one sort task.
BUCKET_BYTES = 2**26

# To limit skew, redistribute the suffixes of anchors with roughly this many runs or more, up to MAX_HOT_ANCHORS anchors.
HOT_RUN_THRESHOLD = 2**13
MAX_HOT_ANCHORS = 2**20

_SAMPLED_PER_HOT_ANCHOR = 32
_SCATTER_BATCH_SIZE = 2**13

_SHUFFLE_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("runs", pa.binary()), ("spans", pa.binary())]
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_PASSAGE_BYTES,
    *,
    rounds: int = ROUNDS,
    bucket_bytes: int = BUCKET_BYTES,
    hot_runs: int = HOT_RUN_THRESHOLD,
) -> DataFrame:
    """Return the row key and `removed`, the maximal (`start`, `end`) byte ranges, for each document with repeats.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in a document with a smaller
    id. Substrings are matched against the original input and never cross document boundaries. Rows that share an
    id are not deduplicated against each other, and null ids sort last.

    Suffixes are sorted in `rounds` passes. Each pass reads all texts and shuffles its share of the suffixes. The
    total shuffle is about 2.5 times the text size, so more rounds take longer but need less disk space.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sorter = SuffixSorter(min_bytes)
    texts = docs.where(f"octet_length(text) >= {min_bytes}").select(
        *named_exprs(**ROW_KEY), "text"
    )
    run_bytes = total_text_bytes(texts) * sorter.runs_per_byte * sorter.dtype.itemsize
    num_buckets = max(
        ceil(run_bytes / rounds / bucket_bytes),
        ceil(get_shuffle_partitions(docs) / rounds),
    )
    hot_anchors = _find_hot_anchors(texts, sorter, hot_runs)

    def find_round_spans(round_idx: int) -> DataFrame:
        bucketed_runs = texts.mapInArrow(
            lambda batches: _partition_runs(
                batches, sorter, hot_anchors, round_idx, rounds, num_buckets
            ),
            "bucket int, runs binary, spans binary",
        )
        return bucketed_runs.repartitionById(num_buckets, "bucket").mapInArrow(
            lambda batches: _find_bucket_spans(batches, sorter, bucket_bytes),
            "id_key long, text_key long, start int, end int",
        )

    with temporary_folder(docs.sparkSession, "passage_dedup") as scratch_dir:
        spans = [
            materialize(find_round_spans(round_idx), f"spans-{round_idx}", scratch_dir)
            for round_idx in range(rounds)
        ]
        return materialize(
            _merge_overlapping_spans(reduce(DataFrame.unionByName, spans)),
            "repeated_spans",
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `removed` ranges, the remaining bytes as `kept_bytes`, and their decoded form as `kept_text`.

    A range may split a multibyte character. `kept_text` drops such partial characters, so it stays
    valid UTF-8. Every row is returned, and a null text is treated as empty.
    """
    gaps_expr = "arrays_zip(array_prepend(removed.end, 0), array_append(removed.start, length(bytes)))"

    def align_to_char_boundary(offset: str, direction: int) -> str:
        candidate_offsets = sql_list(
            f"{offset} + {direction * distance}" for distance in range(4)
        )
        is_char_start = "substring(bytes, i + 1, 1) NOT BETWEEN x'80' AND x'BF'"
        return f"coalesce(get(filter(array({candidate_offsets}), i -> {is_char_start}), 0), {offset})"

    def concat_gaps(start: str, end: str) -> str:
        segment_expr = let(
            f"string(substring(bytes, first + 1, greatest({end} - first, 0)))",
            first=start,
        )
        return let(
            f"concat_ws('', transform({gaps_expr}, gap -> {segment_expr}))",
            bytes="binary(text)",
        )

    joined = pack_input_columns(docs, **ROW_KEY).join(spans, list(ROW_KEY), "left")
    return unpack_input_columns(
        joined.select(
            "carried",
            *named_exprs(
                text="coalesce(carried.text, '')", removed="coalesce(removed, array())"
            ),
        ),
        removed="removed",
        kept_bytes=f"binary({concat_gaps('gap.`0`', 'gap.`1`')})",
        kept_text=concat_gaps(
            align_to_char_boundary("gap.`0`", 1), align_to_char_boundary("gap.`1`", -1)
        ),
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES, **sort_options: int
) -> DataFrame:
    """Apply `remove_spans` to the spans from `find_repeated_spans`. Empty input gives an empty result."""
    return remove_spans(docs, find_repeated_spans(docs, min_bytes, **sort_options))


def _find_hot_anchors(
    texts: DataFrame, sorter: SuffixSorter, hot_runs: int
) -> np.ndarray:
    """Return the most frequent anchors in a sample, sorted by value. The selection only affects performance."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "anchor": sorter.runs(*to_byte_buffer(batch["text"]), {}, 0, 1)[
                        "anchor"
                    ].astype(np.int64)
                }
            )

    fraction = min(1.0, _SAMPLED_PER_HOT_ANCHOR / hot_runs)
    counts = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    top_anchors = (
        counts.where(f"count >= {round(fraction * hot_runs)}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_ANCHORS)
    )
    return np.sort(
        np.array([row.anchor for row in top_anchors], np.int64).astype(np.uint64)
    )


def _partition_runs(
    batches: Iterable[pa.RecordBatch],
    sorter: SuffixSorter,
    hot_anchors: np.ndarray,
    round_idx: int,
    rounds: int,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch and serialize its remaining runs by bucket, along with the spans found so far."""

    def build_shuffle_batch(
        runs: np.ndarray, indices: np.ndarray, spans: np.ndarray
    ) -> pa.RecordBatch:
        bucket_ids = (runs["anchor"] // rounds % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = indices[np.argsort(bucket_ids[indices], kind="stable")]
        groups = np.split(order, np.flatnonzero(run_start_mask(bucket_ids[order]))[1:])
        return pa.record_batch(
            [
                [int(bucket_ids[rows[0]]) for rows in groups],
                [sorter.packed(runs.take(rows)) for rows in groups],
                [chunk.tobytes() for chunk in np.array_split(spans, len(groups))],
            ],
            schema=_SHUFFLE_SCHEMA,
        )

    def split_hot_runs(
        runs: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        anchors = runs["anchor"][indices]
        is_hot = hot_anchors.searchsorted(anchors) < hot_anchors.searchsorted(
            anchors, side="right"
        )
        yield runs, indices[~is_hot]
        hot_indices = indices[is_hot]
        for start in range(0, len(hot_indices), _SCATTER_BATCH_SIZE):
            single_suffix_runs = sorter.singled_out(
                runs.take(hot_indices[start : start + _SCATTER_BATCH_SIZE])
            )
            yield single_suffix_runs, np.arange(len(single_suffix_runs))

    for batch in batches:
        keys = {name: batch[name].to_numpy() for name in ("id_key", "text_key")}
        batch_runs = sorter.runs(
            *to_byte_buffer(batch["text"]), keys, round_idx, rounds
        )
        spans, keep_mask = sorter.sifted(batch_runs)
        for runs, indices in split_hot_runs(batch_runs, np.flatnonzero(keep_mask)):
            if len(indices):
                yield build_shuffle_batch(runs, indices, spans)
                spans = spans[:0]


def _find_bucket_spans(
    batches: Iterable[pa.RecordBatch], sorter: SuffixSorter, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield its repeated spans, deduplicating the buffer whenever it exceeds its size limit."""
    buffered_runs = [np.empty(0, sorter.dtype)]
    buffered_bytes = 0
    max_bytes = 2 * bucket_bytes

    def deduplicate_buffer(is_last: bool) -> pa.RecordBatch:
        runs = np.concatenate([chunk.view(np.uint8) for chunk in buffered_runs]).view(
            sorter.dtype
        )
        buffered_runs.clear()
        spans, keep_mask = sorter.sifted(runs)
        if not is_last:
            buffered_runs.append(runs.compress(keep_mask))
        return _spans_to_record_batch(spans)

    for batch in batches:
        yield _spans_to_record_batch(to_byte_buffer(batch["spans"])[0].view(SPAN_DTYPE))
        for payload in batch["runs"]:
            buffered_runs.append(sorter.unpacked(payload.as_buffer()))
            buffered_bytes += buffered_runs[-1].nbytes
            if buffered_bytes > max_bytes:
                yield deduplicate_buffer(is_last=False)
                buffered_bytes = buffered_runs[0].nbytes
                max_bytes = max(max_bytes, 2 * buffered_bytes)
    yield deduplicate_buffer(is_last=True)


def _spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans: sort starts and ends separately, and split where a start exceeds the previous end."""
    merged_ranges_expr = let(
        "zip_with(opening, closing, (first, last) -> named_struct('start', first, 'end', last))",
        starts="sort_array(transform(ranges, x -> int(shiftright(x, 32))))",
        ends=f"sort_array(transform(ranges, x -> int(x & {2**32 - 1}L)))",
        opening="filter(starts, (x, i) -> i = 0 OR x > ends[i - 1])",
        closing="filter(ends, (x, i) -> i + 1 = size(ends) OR x < starts[i + 1])",
    )
    doc_ranges = spans.groupBy(*ROW_KEY).agg(
        *named_exprs(ranges="collect_set(shiftleft(bigint(start), 32) | `end`)")
    )
    return doc_ranges.select(*ROW_KEY, *named_exprs(removed=merged_ranges_expr))
