"""Deduplicate boilerplate lines shared by many documents, such as menus and licence notices.

Duplicates are detected from 128-bit line hashes and recorded as bitmaps, so no text is shuffled to find them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.llm.documents import (
    ROW_KEY,
    TEXT,
    ascii_lower,
    pack_input_columns,
    let,
    unpack_input_columns,
)
from daybook.llm.execution import materialize
from daybook.operators.layout import get_shuffle_partitions
from daybook.storage.scratch import temporary_folder

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

# Broadcast the bitmaps up to this in-memory size. Above it, the join shuffles the document text.
BROADCAST_THRESHOLD_BYTES = 2**25
_BITMAP_BYTES = "96 + 32 * size(keep)"

# A line is a hot key if it would fill half a partition. Such a line appears about this many times in the sample.
_SAMPLED_PER_HOT_LINE = 64

_HASH_COLUMNS = ("hash", "second_hash")
_LINES = f"split({TEXT}, '\\n')"
_WHITESPACE = r"' \u0009\u000A\u000B\u000C\u000D'"


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the row key and a compressed `keep` bitmap for each document that has lines to drop.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line of at least
    `min_length` code points that appears in at least `min_documents` documents is kept only in the one with the
    largest id, which retains all its occurrences. Rows with the same id count as one document. Rows with a null
    id are not counted and never keep such a line.

    The bitmap is a sorted array of (`word` index, `bits`), holding only the 64-line words that have a zero bit.
    """
    with temporary_folder(docs.sparkSession, "line_dedup") as scratch:
        lines_to_drop = _find_lines_to_drop(
            materialize(_explode_lines(docs, min_length), "lines", scratch),
            min_documents,
        )
        bitmaps = (
            lines_to_drop.groupBy(*ROW_KEY, *named_exprs(word="int(position DIV 64)"))
            .agg(*named_exprs(bits="~bit_or(shiftleft(1L, position % 64))"))
            .groupBy(*ROW_KEY)
            .agg(*named_exprs(keep="sort_array(collect_list(struct(word, bits)))"))
        )
        return materialize(bitmaps, "line_bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text` (the remaining lines joined by newlines).

    All rows are returned. Null or empty text counts as one empty line. Dropping every line yields an empty string.
    """
    skipped_words = "x.word - coalesce(get(keep, i - 1).word, -1) - 1"
    kept_text_expr = let(
        "array_join(filter(lines, (x, i) -> bit_get(coalesce(get(words, int(i DIV 64)), -1L), i % 64) = 1), '\\n')",
        words=f"flatten(transform(keep, (x, i) -> array_append(array_repeat(-1L, {skipped_words}), x.bits)))",
    )
    joined = pack_input_columns(docs, **ROW_KEY).join(
        _broadcast_if_small(bitmaps), list(ROW_KEY), "left"
    )
    return unpack_input_columns(
        joined.select("carried", "keep", "carried.text").select(
            "*", *named_exprs(lines=_LINES)
        ),
        n_lines="bigint(size(lines))",
        n_dropped="coalesce(aggregate(keep, 0L, (total, x) -> total + bit_count(~x.bits)), 0L)",
        kept_text=f"IF(keep IS NULL, {TEXT}, {kept_text_expr})",
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines by running `build_keep_bitmaps` and `apply_bitmaps`. Empty input yields an empty result."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def _broadcast_if_small(bitmaps: DataFrame) -> DataFrame:
    estimated_bytes = bitmaps.selectExpr(f"coalesce(sum({_BITMAP_BYTES}), 0)").first()[
        0
    ]
    return (
        F.broadcast(bitmaps)
        if estimated_bytes <= BROADCAST_THRESHOLD_BYTES
        else bitmaps
    )


def _explode_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keys = ("doc_id", *ROW_KEY, "position")
    return (
        docs.select("doc_id", "text", *named_exprs(**ROW_KEY))
        .selectExpr(*keys[:-1], f"posexplode_outer({_LINES}) AS (position, line)")
        .select(*keys, *named_exprs(line=f"btrim(line, {_WHITESPACE})"))
        .where(f"length(line) >= {min_length}")
        .select(*keys, *named_exprs(line=ascii_lower("line")))
        .select(
            *keys, *named_exprs(hash="xxhash64(line)", second_hash="xxhash64(1, line)")
        )
    )


def _find_lines_to_drop(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop, scanning each hash by descending id so the first document keeps the line.

    Hot lines are salted by document so that range partitioning spreads them across tasks. Their largest id and
    document count come from a separate aggregate, which has at most a few rows per partition.
    """
    num_partitions = get_shuffle_partitions(occurrences)
    hot_hashes = _find_hot_hashes(occurrences, 2 * num_partitions)
    is_hot = f"hash IN ({sql_list(hot_hashes)})" if hot_hashes else "false"
    hot_totals = (
        occurrences.where(is_hot)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            *named_exprs(
                hot_keeper="max(doc_id)", hot_documents="count(DISTINCT doc_id)"
            )
        )
    )
    ordered_window = (
        f"PARTITION BY {sql_list(_HASH_COLUMNS)}, slice ORDER BY doc_id DESC, position"
    )
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        occurrences.select(
            "*",
            *named_exprs(
                slice=f"IF({is_hot}, pmod(xxhash64({sql_list(ROW_KEY)}), {4 * num_partitions}), 0)"
            ),
        )
        .repartitionByRange(num_partitions, *_HASH_COLUMNS, "slice")
        .sortWithinPartitions(*_HASH_COLUMNS, "slice", F.desc("doc_id"), "position")
        .select(
            "*",
            *named_exprs(
                keeper=f"first(doc_id) OVER ({ordered_window})",
                previous=f"lag(doc_id) OVER ({ordered_window})",
            ),
        )
        .select(
            "*",
            *named_exprs(
                documents=f"count(nullif(doc_id, previous)) OVER ({unbounded_window})"
            ),
        )
        .join(F.broadcast(hot_totals), list(_HASH_COLUMNS), "left")
        .where(
            f"coalesce(hot_documents, documents) >= {min_documents} AND NOT doc_id <=> coalesce(hot_keeper, keeper)"
        )
    )


def _find_hot_hashes(occurrences: DataFrame, max_hashes: int) -> list[int]:
    """Sample for hashes covering about 1 / `max_hashes` of all lines or more. The choice only affects performance."""
    fraction = min(
        1.0, max_hashes * _SAMPLED_PER_HOT_LINE / max(occurrences.count(), 1)
    )
    counts = occurrences.select("hash").sample(fraction, seed=0).groupBy("hash").count()
    return [
        row.hash for row in counts.where(f"count >= {_SAMPLED_PER_HOT_LINE}").collect()
    ]
