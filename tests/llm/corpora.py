"""Small test corpora covering edge cases. All texts are synthetic."""

import base64
import os
import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried",
    "id_key",
    "text_key",
    "key",
    "hash",
    "node",
    "words",
    "lines",
    "keep",
    "bytes",
    "x",
    "i",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "Lo",
    "mi",
    "ne",
    "éu",
    "ßa",
    "tri",
    "On",
    "語",
    "po",
    "ul",
    "sh",
    "7",
    "'s",
    "zé",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    rng = random.Random(2)
    boilerplate = generate_text(rng, 8)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "\n",
        "one",
        "One",
        "two words",
        "É" * 40,
        "é" * 40,
        "a" * 700,
        "a" * 300,
    ]
    texts += [
        long_text,
        long_text[: len(long_text) * 9 // 10],
        "\n".join(
            boilerplate if n % 7 == 0 else generate_text(rng, 3) for n in range(300)
        ),
    ]
    texts += [
        f"{generate_text(rng, 20)}\n {boilerplate.translate(_UPPER)}\t\r\n{generate_text(rng, 40)}"
        for _ in range(5)
    ]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 30)}\n{boilerplate}"
        for n in range(6)
    ]
    texts += [
        original,
        original,
        original.replace(" ", " \t "),
        f" {original}",
        original.replace(" ", "\u00a0"),
    ]
    texts += [mutate_text(rng, original, num_changes) for num_changes in range(1, 14)]
    texts += [generate_text(rng, rng.randint(1, 300)) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        *rows[:4],
        (5, original),
        (5, f"{boilerplate}\nother"),
        (None, original),
        (None, None),
        (None, boilerplate),
    ]


def create_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents that includes the conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Assert that the conflicting columns are preserved, then count rows by the given columns."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def min_id(ids: list[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_ranks(name: str) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(
            bytes.split, get_tokenizer_path(name).read_bytes().splitlines()
        )
    }


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
