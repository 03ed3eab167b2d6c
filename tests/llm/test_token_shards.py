import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from daybook.llm.feistel import FeistelPermutation
from daybook.llm.token_shards import TokenShards, write_token_shards

SHARD_LAYOUT = {
    "sequence_length": 64,
    "sequences_per_shard": 150,
    "block_bytes": 150_000,
    "waves": 2,
}


@pytest.fixture(scope="module")
def shards(docs, vocabulary, tmp_path_factory) -> TokenShards:
    return write_token_shards(
        docs,
        vocabulary,
        str(tmp_path_factory.mktemp("shards")),
        "first",
        **SHARD_LAYOUT,
    )


def read_shard_files(shards: TokenShards) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(shards.folder).glob("shard-*"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(FeistelPermutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key)(indices) for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "one")(np.array([5]))


def test_shards_contain_each_document_exactly_once(spark, shards, rows, library_ids):
    index_rows = shards.index(spark).collect()
    sequences = list(TokenShards.open(shards.folder).read())
    assert (
        sorted(row.slot for row in index_rows)
        == sorted(row.sequence for row in index_rows)
        == list(range(len(sequences)))
    )
    document_counts = Counter()
    token_buffer = []
    shard_bytes = read_shard_files(shards)
    for row in sorted(index_rows, key=lambda row: row.sequence):
        assert (
            zlib.crc32(
                shard_bytes[row.shard][
                    row.byte_offset : row.byte_offset + shards.stride
                ]
            )
            == row.crc32
        )
        assert set(sequences[row.slot][row.n_tokens :]) <= {shards.end_id}
        doc_ids = iter(row.doc_ids)
        for token in sequences[row.slot][: row.n_tokens].tolist():
            token_buffer.append(token)
            if token == shards.end_id:
                document_counts[next(doc_ids), tuple(token_buffer[:-1])] += 1
                token_buffer = []
        assert len(list(doc_ids)) == bool(token_buffer)
    assert document_counts == Counter(
        (doc_id, tuple(library_ids(text))) for doc_id, text in rows
    )


def test_read_resumes_from_any_slot(shards):
    all_bytes = b"".join(read_shard_files(shards))
    assert {len(data) for data in read_shard_files(shards)[:-1]} == {150 * 64 * 2}
    for slot in (
        0,
        149,
        150,
        1234,
        shards.sequences - 1,
        shards.sequences,
        shards.sequences + 5,
    ):
        assert (
            b"".join(token_ids.tobytes() for token_ids in shards.read(slot))
            == all_bytes[slot * shards.stride :]
        )


def test_shards_are_independent_of_partitioning_and_wave_count(
    docs, vocabulary, shards, tmp_path
):
    rewritten_shards = write_token_shards(
        docs.repartition(5, "text"),
        vocabulary,
        str(tmp_path / "new"),
        "first",
        **SHARD_LAYOUT | {"waves": 1},
    )
    assert read_shard_files(rewritten_shards) == read_shard_files(shards)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, vocabulary, rewritten_shards.folder, "second")


def test_handles_token_ids_above_uint16_and_empty_input(
    spark, docs, no_docs, vocabulary, tmp_path
):
    large_id_shards = write_token_shards(
        docs.where("text = ''"),
        vocabulary,
        str(tmp_path / "wide"),
        "key",
        sequence_length=3,
        end_id=70_000,
    )
    assert [token_ids.tolist() for token_ids in large_id_shards.read()] == [
        [70_000] * 3
    ]
    empty_shards = write_token_shards(
        no_docs, vocabulary, str(tmp_path / "empty"), "key"
    )
    assert list(empty_shards.read()) == empty_shards.index(spark).collect() == []
