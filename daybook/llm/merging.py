"""Vectorized byte pair encoding (BPE) merges over batches of pieces."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets
from daybook.llm.vocabulary import Vocabulary

# Matrix merging takes quadratic time in the piece length, so longer pieces use a heap.
MAX_MATRIX_PIECE_LENGTH = 96

_NO_ID = -1
_NO_MERGE = 2**31 - 1


class BpeMerger:
    """Encodes pieces as token ids by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pairs = pd.Index(_pair_keys(*vocabulary.pairs.T))
        self._pair_ranks = np.append(vocabulary.pair_ranks, np.int32(_NO_MERGE))
        self._rank_of_pair: dict[tuple[int, int], int] = {}

    def merged(self, pieces: pa.Array) -> pa.Array:
        """Return the 32-bit token ids of each non-empty piece, packed into a binary value."""
        data, offsets = to_byte_buffer(pieces)
        byte_ids = self._vocabulary.byte_ids[data]
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more tokens than bytes, so its ids can be stored at its byte offset.
        ids = np.full(len(data), _NO_ID, np.int32)
        if self._vocabulary.takes_whole_pieces:
            whole_piece_ids = (
                pc.index_in(pieces, self._vocabulary.tokens)
                .fill_null(_NO_ID)
                .to_numpy()
            )
            ids[starts] = whole_piece_ids
            starts = starts[whole_piece_ids == _NO_ID]
            lengths = lengths[whole_piece_ids == _NO_ID]
        is_long = lengths > MAX_MATRIX_PIECE_LENGTH
        self._merge_in_matrix(byte_ids, starts[~is_long], lengths[~is_long], ids)
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens = self._merged_by_heap(byte_ids[start : start + length].tolist())
            ids[start : start + len(tokens)] = tokens
        is_token = ids != _NO_ID
        return to_binary_array(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_in_matrix(
        self,
        byte_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge one pair per row on each pass, keeping rows equally wide and adding shorter pieces as they shrink."""
        max_length = int(lengths.max(initial=0))
        row_starts = starts[:0]
        tokens = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.int32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = np.full((len(new_starts), width + 2), _NO_ID, np.int32)
            new_tokens[:, 1:-1] = byte_ids[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate([row_starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            rows = np.arange(len(row_starts))
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[rows, merge_pos]
            done = min_rank == _NO_MERGE
            ids[row_starts[done, None] + np.arange(width)] = tokens[done, 1:-1]

            keep_mask = np.ones(tokens.shape, bool)
            keep_mask[done] = keep_mask[rows, merge_pos] = False
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            row_starts = row_starts[~done]
            merge_pos = merge_pos[~done]
            rows = rows[: len(tokens)]
            tokens[rows, merge_pos] = merged_ids = self._vocabulary.id_of_rank[
                min_rank[~done]
            ]
            ranks[rows, merge_pos - 1] = self._ranks(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks(
                merged_ids, tokens[rows, merge_pos + 1]
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(_pair_keys(left, right).ravel())
        ].reshape(left.shape)

    def _merged_by_heap(self, tokens: list[int]) -> list[int]:
        if not self._rank_of_pair:
            self._rank_of_pair = dict(
                zip(
                    map(tuple, self._vocabulary.pairs.tolist()),
                    self._pair_ranks.tolist(),
                )
            )
        tokens = [_NO_ID, *tokens, _NO_ID]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(left: int) -> int:
            return self._rank_of_pair.get(
                (tokens[left], tokens[next_pos[left]]), _NO_MERGE
            )

        heap = sorted((get_rank(left), left) for left in range(len(tokens) - 1))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_pos[left]
                tokens[left], tokens[right] = (
                    int(self._vocabulary.id_of_rank[rank]),
                    _NO_ID,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                heapq.heappush(heap, (get_rank(prev_pos[left]), prev_pos[left]))
                heapq.heappush(heap, (get_rank(left), left))
        return [token for token in tokens if token != _NO_ID]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as an integer key. The odd multiplier mixes both ids into the low bits the index hashes on."""
    return left.astype(np.int64) * 2_654_435_761 + right
