"""Byte-level BPE encoding and decoding as Spark column expressions.

Texts are pre-tokenized into pieces by `pretokens`, and merges run only on pieces missing from the task's cache.
There is no shuffle, and memory is bounded by the cache size and the longest text. Special token strings
are encoded as ordinary text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
)
from daybook.llm.merging import BpeMerger
from daybook.llm.pretokens import PreTokenizer
from daybook.llm.vocabulary import Vocabulary

CHUNK_BYTES = 2**21
PIECE_CACHE_SIZE = 2**18


class Encoder:
    """Per-task BPE encoder that caches the token ids of merged pieces across batches."""

    def __init__(self, vocabulary: Vocabulary, cached_pieces: int = PIECE_CACHE_SIZE):
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(vocabulary)
        self._capacity = cached_pieces
        self._pieces = self._ids = pa.array([], pa.binary())

    def in_portions(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts in chunks, yielding each chunk's row slice, flat token ids and row offsets into those ids."""
        for row_slice in chunk_slices(to_byte_buffer(texts)[1], CHUNK_BYTES):
            data, offsets = to_byte_buffer(texts[row_slice])
            starts = self._splitter.piece_starts(data, offsets)
            ids, piece_offsets = to_byte_buffer(
                self._ids_of(to_binary_array(data, np.append(starts, len(data))))
            )
            yield row_slice, ids.view(np.int32), piece_offsets[
                np.searchsorted(starts, offsets)
            ] // 4

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        cache_indices = dict_encoded.indices[num_cached:]
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._merger.merged(self._pieces[num_cached:])]
        )
        ids = self._ids.take(cache_indices)
        if len(self._pieces) > self._capacity:
            retained_indices = pc.unique(cache_indices)[: self._capacity // 2]
            self._pieces, self._ids = self._pieces.take(
                retained_indices
            ), self._ids.take(retained_indices)
        return ids


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text into a struct of token `ids` and their starting UTF-8 byte `offsets`.

    Token `i` decodes to the bytes from `offsets[i]` up to the next offset. A null or empty text has no tokens.
    """
    encoder = Encoder(vocabulary)
    token_lengths = pc.binary_length(vocabulary.tokens).to_numpy()

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, ids, row_offsets in encoder.in_portions(texts):
                positions = lengths_to_offsets(token_lengths[ids]).astype(np.int32)
                byte_offsets = positions[:-1] - np.repeat(
                    positions[row_offsets[:-1]], np.diff(row_offsets)
                )
                yield pa.StructArray.from_arrays(
                    [
                        to_list_array(ids, row_offsets),
                        to_list_array(byte_offsets, row_offsets),
                    ],
                    ["ids", "offsets"],
                )

    return bpe_encode(sanitize_text(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. The result is binary because a token may end mid-character.

    Null arrays and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def bpe_decode(id_arrays: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            to_list_array(tokens.take(id_arrays.flatten()).fill_null(b""), offsets), b""
        )

    return bpe_decode(ids)
