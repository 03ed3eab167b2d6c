"""Jobs that apply each corpus operator to a full source table and return per-row results.

Results contain counts and digests instead of text and tokens, so runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs
from daybook.llm import bpe, line_dedup, packing, passage_dedup, quality
from daybook.llm.documents import TEXT, read_table
from daybook.llm.exact_dedup import find_exact_duplicates
from daybook.llm.execution import limit_arrow_batch_size
from daybook.llm.kd_shards import fit_tree, with_slots
from daybook.llm.minhash import MinHash
from daybook.llm.near_dedup import find_near_duplicates
from daybook.llm.token_shards import write_token_shards
from daybook.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from daybook.llm.vocabulary import load_vocabulary
from daybook.storage.scratch import create_scratch_folder

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0

# Default (verdict, host, path) rules, used when no rule table is given.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def token_round_trip(
    spark: SparkSession, source: str, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    limit_arrow_batch_size(spark)
    vocab = load_vocabulary(vocabulary)
    encoded = read_table(spark, source, "documents").select(
        "doc_id", bpe.encode("text", vocab)["ids"].alias("ids")
    )
    return encoded.select(
        "doc_id",
        *named_exprs(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256)",
        ),
        F.sha2(bpe.decode("ids", vocab), 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, source: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by its URL. `rules` is the path to a Parquet table of verdict, host and path."""
    rule_table = (
        spark.read.parquet(rules) if rules else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(
        read_table(spark, source, "pages").select("page_id", "url"), rule_table
    ).drop("url")


def training_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    key: str = "epoch-0",
    vocabulary: str = MULTILINGUAL_VOCABULARY,
) -> DataFrame:
    """Write all documents as binary token shards in the training order set by `key`, and return the slot index."""
    docs = read_table(spark, source, "documents")
    folder = target or create_scratch_folder(spark, "training_shards")
    return write_token_shards(docs, load_vocabulary(vocabulary), folder, key).index(
        spark
    )


def quality_verdicts(
    spark: SparkSession,
    source: str,
    stratum: str = "lang",
    risk: float = quality.MAX_FALSE_REJECTION_RATE,
) -> DataFrame:
    """Keep or reject each document, using thresholds calibrated on labels to limit false rejections per stratum."""
    signals = quality.with_quality_signals(
        read_table(spark, source, "documents").select("doc_id", "text", stratum)
    )
    evaluated = quality.evaluate_quality(
        signals.drop("text"), read_table(spark, source, "labels"), stratum, risk
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *named_exprs(failed_rules="concat_ws(',', failed_rules)"),
    )


def document_shards(
    spark: SparkSession, source: str, target: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, and write the shards if a target is given.

    `law` is the metric used to balance shards. `grown_shard` is null because adding a shard would move the splits.
    """
    docs = read_table(spark, source, "documents")
    tree = fit_tree(docs, SHARD_DIMENSIONS, shards=shards)
    if target:
        tree.write(docs, target)
    assigned = tree.assign(docs).select(
        "doc_id",
        "size",
        *named_exprs(text_crc32=f"crc32({TEXT})", law="'bytes'"),
        "shard",
    )
    return with_slots(assigned).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_pieces(
    spark: SparkSession,
    source: str,
    capacity: int = packing.SEQUENCE_CAPACITY,
    vocabulary: str = PACKING_VOCABULARY,
) -> DataFrame:
    """Bin-pack all documents into sequences, returning the position and checksum of each piece."""
    docs = read_table(spark, source, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, load_vocabulary(vocabulary), PACKING_END_ID, capacity
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def shared_line_removal(
    spark: SparkSession,
    source: str,
    min_length: int = line_dedup.MIN_LENGTH,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
) -> DataFrame:
    """Drop widely shared lines from all but the last document, returning line counts and a digest of the kept text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_shared_lines(docs, min_length, min_documents)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        *named_exprs(kept_sha256="sha2(kept_text, 256)"),
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).drop("text")


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by word shingle similarity, and identify the one to keep in each cluster."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, MinHash(shingle_words, threshold)).drop("text")


def repeated_passage_removal(
    spark: SparkSession, source: str, min_bytes: int = passage_dedup.MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove passages found in an earlier document, returning byte and span counts and a digest of the kept bytes."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return passage_dedup.drop_repeated_passages(docs, min_bytes).select(
        "doc_id",
        *named_exprs(
            n_bytes=f"bigint(octet_length({TEXT}))",
            n_removed="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )
