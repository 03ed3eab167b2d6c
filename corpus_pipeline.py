"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. All but
the last preserve the document schema and keep `n_chars` in sync with the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.documents import read_table
from daybook.llm.execution import materialize
from daybook.llm.jobs import PACKING_END_ID, PACKING_VOCABULARY
from daybook.llm.line_dedup import drop_shared_lines
from daybook.llm.near_dedup import drop_near_duplicates
from daybook.llm.packing import pack, tokenize_into_pieces
from daybook.llm.passage_dedup import drop_repeated_passages
from daybook.llm.quality import evaluate_quality, with_quality_signals
from daybook.llm.vocabulary import load_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the per-language thresholds derived from the labels."""
    evaluated = evaluate_quality(
        with_quality_signals(_pack_passthrough_columns(docs, "lang")),
        read_table(spark, sf_dir, "labels"),
    )
    return evaluated.where("kept").select(
        *_document_columns(docs, F.col("text"), F.col("others.n_chars"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_kept_text(drop_shared_lines(_pack_passthrough_columns(docs)), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return _with_kept_text(
        drop_repeated_passages(_pack_passthrough_columns(docs)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its position in a sequence."""
    chunks = tokenize_into_pieces(
        docs, load_vocabulary(PACKING_VOCABULARY), PACKING_END_ID
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the source documents, writing each stage's output as Parquet, under `target` if given."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, target)
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs, copying all columns but `text` into the `others` struct to avoid overwrites."""
    passthrough = F.struct(
        *(F.col(f"`{name}`") for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", *required_columns, passthrough.alias("others"))


def _document_columns(docs: DataFrame, text: Column, n_chars: Column) -> list[Column]:
    columns_by_name = {name: F.col("others")[name] for name in docs.columns} | {
        "text": text,
        "n_chars": n_chars,
    }
    return [
        columns_by_name[field.name].cast(field.dataType).alias(field.name)
        for field in docs.schema
    ]


def _with_kept_text(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    return cleaned.select(
        *_document_columns(docs, F.col("kept_text"), F.length("kept_text"))
    )
