"""Sequence packing: bin-pack documents into training sequences without splitting any that fit in one."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs
from daybook.llm.arrays import to_binary_array, explode_indices, lengths_to_offsets
from daybook.llm.bpe import Encoder, sanitize_text
from daybook.llm.documents import pack_input_columns, unpack_input_columns
from daybook.llm.execution import limit_arrow_batch_size, constant_array, materialize
from daybook.llm.patterns import LENGTH_CLASSES, Layout, build_packing_plan
from daybook.llm.vocabulary import Vocabulary

SEQUENCE_CAPACITY = 2048

# Minimum size and approximate maximum number of the salted groups used to rank pieces of the same length.
_MIN_GROUP_SIZE = 256
_MAX_GROUPS = 2**16

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens, without a shuffle.

    Only documents over the capacity are split, and every piece but the first is full. Each row has the `doc_id`,
    the `piece` index, its `start` in the document, its `length`, and its token `ids` as little-endian uint32.
    A null or empty text yields only `end_id`. Duplicate rows and null ids get no special handling.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = Encoder(vocabulary)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, offsets in encoder.in_portions(batch["text"]):
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_idx, piece_idx = explode_indices(piece_counts)
                ends = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                lengths = np.minimum(ends, capacity)
                tokens = to_binary_array(
                    np.insert(token_ids.astype("<u4"), offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                )
                columns = [
                    batch["doc_id"][rows].take(doc_idx),
                    piece_idx.astype(np.int32),
                    ends - lengths,
                    lengths,
                    tokens,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each piece a `sequence_id`, contiguous from 0, and an `offset` within that sequence.

    A single plan is built for the whole corpus from the length histogram (see `patterns`). Pieces are ranked
    within each length, with frequent lengths spread across tasks, and the n-th piece takes the n-th slot of that
    length. The sizes of the histogram and the plan are bounded by the capacity.

    Requires `doc_id`, `piece` and `length`. Rows are materialized and shuffled once, so drop unneeded columns first.
    Duplicate pieces each get a slot, and empty input gives an empty result. A length that is null or exceeds the
    capacity raises an error.
    """
    pieces_df = materialize(
        pack_input_columns(
            pieces, length="coalesce(bigint(length), 0)", draw="xxhash64(doc_id, piece)"
        ),
        "pieces",
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots = np.array(
        list(_iter_slots(build_packing_plan(histogram, capacity, length_classes))),
        np.int64,
    )
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T)))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return unpack_input_columns(
        _rank_within_length(pieces_df, histogram, capacity).join(
            F.broadcast(slots_df), join_condition
        ),
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    concat_ids_expr = "aggregate(parts.ids, x'', (so_far, ids) -> concat(so_far, ids))"
    sequence_parts = packed.groupBy("sequence_id").agg(
        *named_exprs(parts=sorted_parts_expr)
    )
    return sequence_parts.select(
        "sequence_id",
        *named_exprs(
            ids=concat_ids_expr, doc_ids="parts.doc_id", offsets="parts.offset"
        )
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Add each piece's `rank` within its length. Lengths are salted into separately ranked groups to avoid skew."""
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    groups_per_length = 1 + counts // max(_MIN_GROUP_SIZE, counts.sum() // _MAX_GROUPS)
    first_group = lengths_to_offsets(groups_per_length)[:-1]
    salt = F.pmod("draw", constant_array(groups_per_length, "long")[F.col("length")])
    salted = pieces.withColumn(
        "group", constant_array(first_group, "long")[F.col("length")] + salt
    )

    group_sizes = dict(salted.groupBy("group").count().collect())
    group_offsets = lengths_to_offsets(
        np.array(
            [group_sizes.get(group, 0) for group in range(groups_per_length.sum())]
        )
    )
    first_rank = constant_array(
        group_offsets[:-1] - np.repeat(group_offsets[first_group], groups_per_length),
        "long",
    )[F.col("group")]
    return salted.withColumn(
        "rank",
        first_rank
        + F.expr("row_number() OVER (PARTITION BY `group` ORDER BY draw) - 1"),
    )


def _iter_slots(plan: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row for each run of equal lengths in each layout, with its range of piece ranks."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats
