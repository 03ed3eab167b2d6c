import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.arrays import to_byte_buffer
from daybook.llm.bpe import Encoder, decode, encode
from daybook.llm.jobs import PACKING_VOCABULARY
from daybook.llm.pretokens import PreTokenizer
from daybook.llm.vocabulary import load_vocabulary, vocabulary_from_ranks
from tests.llm.corpora import SPLIT_PATTERN, build_tiktoken_encoding, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"'stmdrevlSa1 \n\t.é語😀²\u00a0\u3000\x1c\x85\x00\u0301",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    chunks = encoder.in_portions(pa.array(texts))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in pairwise(offsets)
    ]


def test_pretokenizer_matches_split_regex():
    texts = generate_edge_case_texts(20_000) + [
        "".join(chars) for chars in product("'sle1. \n", repeat=5)
    ]
    data, offsets = to_byte_buffer(pa.array(texts))
    starts = [*PreTokenizer().piece_starts(data, offsets), len(data)]
    pattern = regex.compile(
        SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}"
        )
    )
    pretokens = [data[start:end].tobytes().decode() for start, end in pairwise(starts)]
    assert pretokens == [
        pretoken for text in texts for pretoken in pattern.findall(text)
    ]


def test_token_ids_match_tiktoken_across_unicode_with_small_cache(
    vocabulary, library_ids
):
    encoder = Encoder(vocabulary, cached_pieces=50)
    unicode_texts = [
        f"a{chr(code_point)}1{chr(code_point)} s"
        for code_point in [*range(0, 0xD800, 3), *range(0xE000, 0x20000, 3)]
    ]
    for texts in (
        generate_edge_case_texts(3000),
        unicode_texts,
        ["ab" * 4000, " " * 500 + "x", "語" * 97, "=" * 96],
        generate_edge_case_texts(50),
    ):
        assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_token_unreachable_by_merges_is_encoded_on_exact_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    texts = ["abc", "abcd", "aaaaa"]
    assert encode_texts(Encoder(vocabulary_from_ranks(ranks)), texts) == [
        build_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


def test_json_vocabulary_ids_match_huggingface_tokenizers(rows):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path(PACKING_VOCABULARY))
    )
    reference_tokenizer.encode_special_tokens = True
    texts = generate_edge_case_texts(3000) + [text or "" for _, text in rows]
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(Encoder(load_vocabulary(PACKING_VOCABULARY)), texts) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_encode_decode_round_trip_and_token_offsets(
    docs, rows, vocabulary, library_ids
):
    result_df = docs.withColumn("tokens", encode("text", vocabulary)).withColumn(
        "back", decode("tokens.ids", vocabulary)
    )
    result_rows = result_df.collect()
    token_bytes = vocabulary.tokens.to_pylist()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        data = (row.text or "").encode()
        assert row.tokens.ids == library_ids(row.text)
        assert row.back == data
        assert [
            data[start:end] for start, end in pairwise([*row.tokens.offsets, len(data)])
        ] == [token_bytes[token_id] for token_id in row.tokens.ids]


def test_handles_invalid_utf8_null_ids_and_empty_input(
    spark, no_docs, vocabulary, library_ids
):
    # The 0xFF byte is synthetic test input: it never occurs in valid UTF-8.
    invalid_utf8_col = encode(F.expr("string(x'61FF62')"), vocabulary)["ids"]
    null_element_col = decode(F.expr(f"array(NULL, {library_ids('a')[0]})"), vocabulary)
    null_array_col = decode(F.lit(None).cast("array<int>"), vocabulary)
    assert tuple(
        spark.range(1)
        .select(invalid_utf8_col, null_element_col, null_array_col)
        .first()
    ) == (library_ids("a\ufffdb"), b"a", b"")
    assert no_docs.select(encode("text", vocabulary)).collect() == []
