"""Incremental exact deduplication using an extendible hash index on shared storage.

    <folder>/segments/<id>/bucket=<n>/   Parquet entries: a text, its smallest id and its count
    <folder>/commits/000000003.json      the directory and the current segment of each bucket

The leading bits of a text's hash select a directory slot, which points to a bucket, so each bucket covers a
key range. An overfull bucket is split in two, and the directory doubles when a split needs another bit.
Each bucket is processed by a single task, which compares texts byte for byte and chains distinct texts with
the same key under increasing `link` numbers, so a hash collision never merges documents.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty. A row with a null id is counted, but is kept only if its text has no non-null id.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.llm.documents import TEXT, pack_input_columns, let, unpack_input_columns
from daybook.llm.execution import constant_array, materialize, write_table
from daybook.storage.files import Journal
from daybook.storage.scratch import temporary_folder, create_scratch_folder

BUCKET_BYTES = 2**25
KEY_BITS = 63

# Cap the directory, which is sent to every task, at about four million slots. Beyond that, buckets grow instead.
MAX_DEPTH = 22

# Pre-aggregate a text before the shuffle if its duplicates exceed this fraction of a bucket, for up to MAX_HOT_KEYS texts.
HOT_SHARE = 1 / 32
MAX_HOT_KEYS = 2**16

_ENTRY_BYTES = 32
_ENTRY_SCHEMA = (
    "key long, link int, size long, text string, keep_id long, group_size long"
)

# Literal replacements are several times faster than a regex, so use the regex only for the few texts with repeated whitespace.
_NORMALISED_TEXT = let(
    "IF(contains(spaced, '  '), regexp_replace(spaced, '  +', ' '), spaced)",
    spaced=reduce(
        lambda expr, code_point: f"replace({expr}, chr({code_point}), ' ')",
        range(0x09, 0x0E),
        TEXT,
    ),
)


@dataclass(frozen=True)
class Directory:
    """Mapping from slots to buckets. Bucket 1 covers all keys, and bucket n splits into 2n and 2n + 1."""

    slots: tuple[int, ...] = (1,)

    @property
    def depth(self) -> int:
        return _depth(len(self.slots))

    def bucket(self, key_col: str = "key") -> Column:
        return self.per_slot(self.slots, key_col)

    def per_slot(self, values: Iterable[int], key_col: str = "key") -> Column:
        return constant_array(values, "int")[
            F.shiftright(key_col, KEY_BITS - self.depth)
        ]

    def split(self, buckets: Collection[int]) -> "Directory":
        needs_doubling = any(_depth(bucket) == self.depth for bucket in buckets)
        slots = [bucket for bucket in self.slots for _ in range(1 + needs_doubling)]
        # With a 1 bit prepended, the binary prefixes of a slot index are the ids of all buckets that could contain it.
        depth = _depth(len(slots))
        child_buckets = (
            (2**depth + slot) >> max(depth - _depth(bucket) - 1, 0)
            for slot, bucket in enumerate(slots)
        )
        return Directory(
            tuple(
                child if bucket in buckets else bucket
                for bucket, child in zip(slots, child_buckets)
            )
        )


class TextIndex:
    """Index of the distinct texts added so far. Without a folder, it lasts only as long as the application.

    Each addition becomes visible atomically with its commit file. Only one writer is supported at a time.
    `key_bits` is fixed by the first addition; using fewer bits only lengthens the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "text_index")
        self.bucket_bytes = bucket_bytes
        self._commits = Journal(spark, f"{self.folder}/commits")
        initial_state = {
            "number": 0,
            "batch": None,
            "key_bits": key_bits,
            "slots": [1],
            "segments": {},
        }
        self._state = self._commits.latest() or initial_state

    @property
    def directory(self) -> Directory:
        return Directory(tuple(self._state["slots"]))

    @property
    def segments(self) -> dict[int, str]:
        """Mapping from each non-empty bucket to its current segment."""
        return {
            int(bucket): segment for bucket, segment in self._state["segments"].items()
        }

    def entries(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the entries of the given buckets, or of all buckets by default."""
        paths = [
            f"{self.folder}/segments/{segment}/bucket={bucket}"
            for bucket, segment in self.segments.items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def add(self, docs: DataFrame, batch: int | None = None) -> "TextIndex":
        """Upsert documents into the index, rewriting only the affected buckets.

        Pass an increasing `batch` number to make additions idempotent: an already committed batch is skipped.
        """
        last_batch = self._state["batch"]
        if None not in (batch, last_batch) and batch <= last_batch:
            return self
        new_entries = self._keyed(docs).select(
            "key",
            "text",
            *named_exprs(
                size="bigint(octet_length(text))",
                keep_id="bigint(carried.doc_id)",
                group_size="1L",
            ),
        )
        with temporary_folder(self.spark, "text_index") as scratch_dir:
            key_counts = materialize(
                new_entries.groupBy("key", "size").count(), "copies", scratch_dir
            )
            affected_buckets = {
                row[0]
                for row in key_counts.select(self.directory.bucket())
                .distinct()
                .collect()
            }
            old_entries = self.entries(affected_buckets).drop("link")
            directory, output_buckets = self._grown(
                key_counts.drop("count").unionByName(old_entries.select("key", "size")),
                scratch_dir,
            )
            hot_keys = self._hot_keys(key_counts)

        new_segment = uuid4().hex
        if output_buckets:
            entries = _build_hash_chains(
                _preaggregate_hot_keys(new_entries, hot_keys).unionByName(old_entries),
                directory,
                output_buckets,
            )
            write_table(entries, f"{self.folder}/segments/{new_segment}", ["bucket"])
        unchanged_segments = {
            bucket: segment
            for bucket, segment in self.segments.items()
            if bucket not in affected_buckets
        }
        state = self._state | {
            "number": self._state["number"] + 1,
            "batch": last_batch if batch is None else batch,
            "slots": directory.slots,
            "segments": unchanged_segments | dict.fromkeys(output_buckets, new_segment),
        }
        self._commits.add(state["number"], state)
        self._state = state
        return self

    def with_groups(self, docs: DataFrame) -> DataFrame:
        """Add `keep_id`, `group_size`, `kept` and `text_sha256` to documents that are already indexed.

        Texts were compared byte for byte during indexing, so any text without an overflow entry (`link > 0`)
        is the head of its chain. Only the rare overflow entries need the text in the join key; the rest
        are joined by hash key. Duplicate rows get the same result.
        """
        entries = self.entries()
        overflow_entries = materialize(
            entries.where("link > 0").select("key", "text", "link"), "chained_texts"
        )
        keyed_docs = (
            self._keyed(docs)
            .join(overflow_entries, ["key", "text"], "left")
            .select(
                "carried",
                "key",
                *named_exprs(link="coalesce(link, 0)", digest="sha2(text, 256)"),
            )
        )
        return unpack_input_columns(
            keyed_docs.join(entries.drop("text"), ["key", "link"], "left"),
            keep_id="keep_id",
            group_size="group_size",
            kept="carried.doc_id <=> keep_id",
            text_sha256="digest",
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        key_bits = self._state["key_bits"]
        key_expr = f"shiftleft(shiftrightunsigned(xxhash64(text), {64 - key_bits}), {KEY_BITS - key_bits})"
        return pack_input_columns(docs, text=_NORMALISED_TEXT).select(
            "*", *named_exprs(key=key_expr)
        )

    def _grown(
        self, key_sizes: DataFrame, scratch_dir: str
    ) -> tuple[Directory, set[int]]:
        """Split buckets until no splittable one is overfull. Return the directory and the buckets containing these keys."""
        unused_bits = KEY_BITS - MAX_DEPTH
        by_prefix = key_sizes.distinct().groupBy(
            *named_exprs(
                key=f"shiftleft(shiftright(key, {unused_bits}), {unused_bits})"
            )
        )
        prefix_sizes = materialize(
            by_prefix.agg(*named_exprs(bytes=f"sum(size + {_ENTRY_BYTES})")),
            "loads",
            scratch_dir,
        )
        is_overfull = named_exprs(
            overfull=f"sum(bytes) > {self.bucket_bytes} AND count(*) > 1"
        )
        directory = self.directory
        while True:
            overfull_by_bucket = dict(
                prefix_sizes.groupBy(directory.bucket().alias("bucket"))
                .agg(*is_overfull)
                .collect()
            )
            if not any(overfull_by_bucket.values()):
                return directory, set(overfull_by_bucket)
            directory = directory.split(
                {bucket for bucket, overfull in overfull_by_bucket.items() if overfull}
            )

    def _hot_keys(self, key_counts: DataFrame) -> list[int]:
        duplicate_sizes = key_counts.select(
            "key", *named_exprs(bytes=f"(count - 1) * (size + {_ENTRY_BYTES})")
        )
        hot_keys_df = duplicate_sizes.where(
            f"bytes > {int(self.bucket_bytes * HOT_SHARE)}"
        ).orderBy(F.desc("bytes"))
        return [row.key for row in hot_keys_df.take(MAX_HOT_KEYS)]


def find_exact_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add the documents to an index (a new one by default) and return all of them with their duplicate groups.

    Empty input produces an empty result.
    """
    return TextIndex(docs.sparkSession, folder).add(docs).with_groups(docs)


def _depth(number: int) -> int:
    return number.bit_length() - 1


def _aggregate_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    agg_exprs = named_exprs(keep_id="min(keep_id)", group_size="sum(group_size)")
    return df.groupBy(*extra_keys, "key", "text", "size").agg(*agg_exprs)


def _preaggregate_hot_keys(df: DataFrame, hot_keys: list[int]) -> DataFrame:
    if not hot_keys:
        return df
    is_hot_key = f"key IN ({sql_list(hot_keys)})"
    return df.where(f"NOT {is_hot_key}").unionByName(
        _aggregate_duplicates(df.where(is_hot_key))
    )


def _build_hash_chains(
    df: DataFrame, directory: Directory, buckets: set[int]
) -> DataFrame:
    """Repartition to one partition per bucket, then aggregate duplicate texts and chain hash collisions."""
    partition_ids = {
        bucket: partition_id for partition_id, bucket in enumerate(sorted(buckets))
    }
    assigned_df = df.withColumn(
        "owner",
        directory.per_slot(partition_ids.get(bucket, 0) for bucket in directory.slots),
    )
    chain_position = named_exprs(
        link="row_number() OVER (PARTITION BY owner, key ORDER BY group_size DESC, text) - 1"
    )
    entries = _aggregate_duplicates(
        assigned_df.repartitionById(len(partition_ids), "owner"), "owner"
    )
    return entries.select(
        "key",
        *chain_position,
        "size",
        "text",
        "keep_id",
        "group_size",
        directory.bucket().alias("bucket"),
    )
