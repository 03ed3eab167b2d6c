"""Token shards in training order, which a trainer reads sequentially and can resume from any slot.

    <folder>/shard-0000000.bin   fixed-length sequences of little-endian unsigned token ids, with no header
    <folder>/index/              one Parquet row per slot: its location, document ids and checksum
    <folder>/manifest.json       written last, so a folder without one is incomplete

Shards are written with pyarrow, so the folder must be on a file system accessible to both pyarrow and Spark.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs
from daybook.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    explode_indices,
    to_list_array,
    lengths_to_offsets,
)
from daybook.llm.bpe import Encoder, sanitize_text
from daybook.llm.documents import total_text_bytes
from daybook.llm.execution import (
    limit_arrow_batch_size,
    constant_array,
    materialize,
    write_table,
)
from daybook.llm.feistel import FeistelPermutation
from daybook.llm.vocabulary import Vocabulary
from daybook.storage.files import HadoopFolder
from daybook.storage.scratch import temporary_folder

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
NUM_WRITE_PASSES = 4

# Documents are packed in blocks of about this much text. Once MAX_BLOCKS is reached, the block size grows instead.
BLOCK_BYTES = 2**24
MAX_BLOCKS = 2**18

_MANIFEST_FILENAME = "manifest.json"
_SEQUENCE_SCHEMA = "number long, n_tokens long, doc_ids array<long>, tokens binary"
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class TokenShards:
    """A folder of token shards. A slot's shard and byte offset are computed from its number alone."""

    folder: str
    key: str
    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        """Open a completed shard folder. Reading does not require a Spark session."""
        fs, path = FileSystem.from_uri(folder)
        with fs.open_input_stream(f"{path}/{_MANIFEST_FILENAME}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    def locate(self, shard: int) -> tuple[FileSystem, str]:
        fs, path = FileSystem.from_uri(self.folder)
        return fs, f"{path}/shard-{shard:07d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting with a single seek to `first_slot`."""
        first_shard, slot_offset = divmod(
            min(first_slot, self.sequences), self.sequences_per_shard
        )
        for shard in range(first_shard, self.shards):
            fs, path = self.locate(shard)
            with fs.open_input_file(path) as file:
                file.seek(slot_offset * self.stride if shard == first_shard else 0)
                while record := file.read(self.stride):
                    yield np.frombuffer(record, self.dtype)

    def index(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_INDEX_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(f"{self.folder}/index")
        )


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    end_id: int | None = None,
    waves: int = NUM_WRITE_PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> TokenShards:
    """Tokenize all documents, pack them into sequences and write those in a shuffled order seeded by `key`.

    Documents are hash-partitioned into blocks and concatenated, each followed by `end_id` (by default the
    first id after the vocabulary), which also pads a block's last sequence. A Feistel permutation maps each
    sequence number to a slot, and each range of slots goes to the task that writes its shard. Shards are
    written in up to `waves` passes to limit shuffle disk usage.

    The output depends on the rows and parameters, not on input order or partitioning, so a retried task
    writes the same bytes. Null or empty text produces only the end id, duplicate rows are preserved, null
    ids are indexed as null, and empty input produces no shards. `folder` must be an absolute path or URI
    that does not already contain shards.
    """
    spark = docs.sparkSession
    target = HadoopFolder(docs.sparkSession, folder)
    if target.has("index"):
        raise FileExistsError(f"{folder} holds shards already")
    limit_arrow_batch_size(spark)
    end_id = len(vocabulary) if end_id is None else end_id
    dtype = "<u2" if max(len(vocabulary) - 1, end_id) < 2**16 else "<u4"
    num_blocks = min(max(1, ceil(total_text_bytes(docs) / block_bytes)), MAX_BLOCKS)
    encoder = Encoder(vocabulary)
    packed = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            sanitize_text("text").alias("text"),
        )
        .withColumn("draw", F.xxhash64("doc_id", "text"))
        .repartitionById(num_blocks, F.expr(f"int(pmod(draw, {num_blocks}))"))
        .sortWithinPartitions("draw", "doc_id", "text")
        .mapInArrow(
            lambda batches: _pack_sequences(
                batches, encoder, sequence_length, dtype, end_id
            ),
            _SEQUENCE_SCHEMA,
        )
        .withColumn("block", F.spark_partition_id())
    )
    with temporary_folder(spark, "token_shards") as scratch:
        sequences = materialize(packed, "sequences", scratch)
        counts = dict(sequences.groupBy("block").count().collect())
        block_offsets = [
            0,
            *accumulate(counts.get(block, 0) for block in range(num_blocks)),
        ]
        shards = TokenShards(
            folder,
            key,
            block_offsets[-1],
            sequence_length,
            sequences_per_shard,
            dtype,
            end_id,
        )
        numbered = sequences.withColumn(
            "sequence",
            constant_array(block_offsets, "long")[F.col("block")] + F.col("number"),
        )
        shards_per_pass = max(
            ceil(shards.shards / waves), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, max(shards.shards, 1), shards_per_pass):
            write_table(
                _write_shard_range(numbered, shards, first_shard, shards_per_pass),
                f"{folder}/index/from-{first_shard:07d}",
            )
    target.create_text(_MANIFEST_FILENAME, json.dumps(asdict(shards)))
    return shards


def _pack_sequences(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    length: int,
    dtype: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one block's documents into fixed-length sequences, buffering leftover tokens for the next chunk."""
    tokens, doc_ends, doc_ids, num_emitted = (
        np.empty(0, dtype),
        np.empty(0, np.int64),
        pa.array([], pa.int64()),
        0,
    )

    def build_sequence_batch(count: int) -> pa.RecordBatch:
        bounds = np.arange(count + 1) * length
        unpadded_ends = np.minimum(bounds[1:], doc_ends[-1])
        first_doc = np.searchsorted(doc_ends, bounds[:-1], side="right")
        doc_counts = np.searchsorted(doc_ends, unpadded_ends) - first_doc + 1
        rows, positions = explode_indices(doc_counts)
        sequence_doc_ids = to_list_array(
            doc_ids.take(first_doc[rows] + positions), lengths_to_offsets(doc_counts)
        )
        columns = [
            num_emitted + np.arange(count),
            unpadded_ends - bounds[:-1],
            sequence_doc_ids,
            to_binary_array(tokens, bounds),
        ]
        return pa.record_batch(
            columns, names=["number", "n_tokens", "doc_ids", "tokens"]
        )

    for batch in batches:
        for rows, token_ids, offsets in encoder.in_portions(batch["text"]):
            doc_ends = np.concatenate(
                [doc_ends, len(tokens) + offsets[1:] + np.arange(1, len(offsets))]
            )
            tokens = np.concatenate(
                [tokens, np.insert(token_ids.astype(dtype), offsets[1:], end_id)]
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][rows]])
            if num_full := len(tokens) // length:
                yield build_sequence_batch(num_full)
                docs_consumed = int(
                    np.searchsorted(doc_ends, num_full * length, side="right")
                )
                tokens, doc_ends, doc_ids = (
                    tokens[num_full * length :],
                    doc_ends[docs_consumed:] - num_full * length,
                    doc_ids[docs_consumed:],
                )
                num_emitted += num_full
    if len(tokens):
        tokens = np.pad(tokens, (0, length - len(tokens)), constant_values=end_id)
        yield build_sequence_batch(1)


def _write_shard_range(
    sequences: DataFrame, shards: TokenShards, first_shard: int, num_shards: int
) -> DataFrame:
    """Return the index rows for `num_shards` shards from `first_shard`. Evaluating them writes the shards."""
    permutation = FeistelPermutation(shards.sequences, shards.key)

    @F.arrow_udf("long")
    def assign_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation(sequence_numbers.to_numpy()))

    shard_size = shards.sequences_per_shard
    location_columns = named_exprs(
        shard=f"slot DIV {shard_size}",
        byte_offset=f"slot % {shard_size} * {shards.stride}",
    )
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for the filter.
    return (
        sequences.withColumn("slot", assign_slots.asNondeterministic()("sequence"))
        .select("slot", *location_columns, "sequence", "n_tokens", "doc_ids", "tokens")
        .where(f"shard >= {first_shard} AND shard < {first_shard + num_shards}")
        .repartitionById(
            max(1, min(num_shards, shards.shards - first_shard)),
            F.expr(f"int(shard - {first_shard})"),
        )
        .sortWithinPartitions("slot")
        .mapInArrow(lambda batches: _write_shard(batches, shards), _INDEX_SCHEMA)
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Write a shard to a temporary file and then rename it, so a failed task never exposes a partial shard."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = shards.locate(first_batch["shard"][0].as_py())
    temp_path = f"{path}.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            records = to_byte_buffer(batch["tokens"])[0]
            file.write(records)
            checksums = pa.array(
                map(zlib.crc32, records.reshape(-1, shards.stride)), pa.int64()
            )
            yield batch.drop_columns("tokens").append_column("crc32", checksums)
    fs.move(temp_path, path)
