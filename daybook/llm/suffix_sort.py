"""Most-significant-digit (MSD) radix sort of suffixes, limited in depth to the minimum duplicate length.

A suffix's window is its first `depth` bytes. The leading radix digit is the anchor (minimizer): the minimum
hash of the short substrings in the window. Equal windows share an anchor, and adjacent suffixes usually do too.
Those are grouped into a run that stores their bytes once, in under a tenth of the space that separate windows
would take. The remaining digits are the window's bytes in order. Singleton groups are dropped from the sort,
so the groups that remain at full depth are the duplicate windows.
"""

from collections.abc import Iterator

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.arrays import (
    run_start_mask,
    explode_indices,
    mix64,
    lengths_to_offsets,
    chunk_slices,
)

# Shorter anchors give longer runs; longer anchors give fewer chance matches.
ANCHOR_BYTES = 16

SPAN_DTYPE = np.dtype(
    [("id_key", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

_RUN_HEADER_FIELDS = [
    ("id_key", "<i8"),
    ("text_key", "<i8"),
    ("start", "<i4"),
    ("suffixes", "u1"),
]

# Sized so that the working arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**11


class SuffixSorter:
    """Builds, serializes and deduplicates runs of `depth`-byte windows.

    A run holds its document's keys, its `start` offset, the number of `suffixes`, their `anchor` and its `text`.
    """

    def __init__(self, depth: int):
        if depth < 1:
            raise ValueError("a repeat must be at least one byte long")
        self.depth = depth
        self._anchor_bytes = min(ANCHOR_BYTES, (depth + 1) // 2)
        self._places = depth - self._anchor_bytes + 1
        self._longest_run = min(self._places, 255)
        self._width = depth + self._longest_run - 1
        self.dtype = np.dtype(
            [*_RUN_HEADER_FIELDS, ("anchor", "<u8"), ("text", "u1", (self._width,))]
        )

    @property
    def runs_per_byte(self) -> float:
        return 2 / (self._longest_run + 1)

    def runs(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        keys: dict[str, np.ndarray],
        partition_id: int,
        num_partitions: int,
    ) -> np.ndarray:
        """Build runs from concatenated texts, keeping those whose anchor is in the given hash partition."""
        padded = np.concatenate([data, np.zeros(self._width + 8, np.uint8)])
        starts, anchors = self._anchor_changes(padded, offsets)
        counts = np.diff(starts, append=len(data))
        text_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        selected = np.flatnonzero(
            (starts + self.depth <= offsets[text_indices + 1])
            & (anchors % num_partitions == partition_id)
        )

        rows, chunk_indices = explode_indices(-(-counts[selected] // self._longest_run))
        rows = selected[rows]
        suffix_offsets = chunk_indices * self._longest_run
        run_starts = starts[rows] + suffix_offsets
        text_indices = text_indices[rows]
        runs = np.zeros(len(rows), self.dtype)
        for name, values in keys.items():
            runs[name] = values[text_indices]
        runs["start"] = run_starts - offsets[text_indices]
        runs["suffixes"] = np.minimum(counts[rows] - suffix_offsets, self._longest_run)
        runs["anchor"] = anchors[rows]
        runs["text"] = sliding_window_view(padded, self._width)[run_starts]
        return runs

    def singled_out(self, runs: np.ndarray) -> np.ndarray:
        """Explode to one run per suffix, anchored by a hash of its full window, to reduce skew from hot anchors."""
        rows, suffix_offsets = explode_indices(runs["suffixes"])
        exploded = runs.take(rows)
        exploded["start"] += suffix_offsets
        exploded["suffixes"] = 1
        windows = sliding_window_view(runs["text"], self.depth, axis=1)[
            rows, suffix_offsets
        ]
        exploded["text"][:, : self.depth] = windows
        for digit in np.pad(windows, [(0, 0), (0, -self.depth % 8)]).view("<u8").T:
            exploded["anchor"] = mix64(exploded["anchor"] + digit)
        return exploded

    def sifted(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of windows that also occur under a smaller id, and a mask of runs with any other window.

        The smallest id for each window is retained, so retained runs can be deduplicated again with further runs.
        """
        spans = [np.empty(0, SPAN_DTYPE)]
        keep_mask = np.ones(len(runs), bool)
        for rows in _iter_candidate_groups(runs):
            batch = runs.take(rows)
            run_indices, first, end = self._repeated_stretches(batch)
            keep_mask[
                rows[run_indices[end - first == batch["suffixes"][run_indices]]]
            ] = False
            start = batch["start"][run_indices]
            fields = [
                batch["id_key"][run_indices],
                batch["text_key"][run_indices],
                start + first,
                start + end + self.depth - 1,
            ]
            spans.append(np.rec.fromarrays(fields, SPAN_DTYPE))
        return np.concatenate(spans), keep_mask

    def packed(self, runs: np.ndarray) -> bytes:
        """Serialize and compress runs by field. An anchor's high 32 bits suffice to distinguish groups in a bucket."""
        fields = [
            *(runs[name] for name, _ in _RUN_HEADER_FIELDS),
            (runs["anchor"] >> 32).astype("<u4"),
        ]
        byte_planes = (
            np.ascontiguousarray(field)
            .view(np.uint8)
            .reshape(len(runs), -1)
            .T.tobytes()
            for field in fields
        )
        parts = (
            len(runs).to_bytes(4, "little"),
            *byte_planes,
            runs["text"][self._used(runs)].tobytes(),
        )
        compressor = zstandard.ZstdCompressor(level=1).compressobj()
        blocks = (
            compressor.compress(part)
            + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for part in parts
        )
        return b"".join([*blocks, compressor.flush()])

    def unpacked(self, payload: bytes) -> np.ndarray:
        data = np.frombuffer(
            zstandard.ZstdDecompressor().decompressobj().decompress(payload), np.uint8
        )
        runs = np.zeros(int.from_bytes(data[:4], "little"), self.dtype)
        offset = 4
        for name, field_dtype in [*_RUN_HEADER_FIELDS, ("anchor", "<u4")]:
            size = len(runs) * np.dtype(field_dtype).itemsize
            runs[name] = np.frombuffer(
                data[offset : offset + size].reshape(-1, len(runs)).T.tobytes(),
                field_dtype,
            )
            offset += size
        runs["text"][self._used(runs)] = data[offset:]
        return runs

    def _used(self, runs: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each run's text that its windows cover."""
        masks_by_count = (
            np.arange(self._width)
            < np.arange(self._longest_run + 1)[:, None] + self.depth - 1
        )
        return masks_by_count.take(runs["suffixes"], axis=0)

    def _anchor_changes(
        self, padded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the anchor changes, a text starts or its windows end, and the anchor at each."""
        size = int(offsets[-1])
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[offsets] = is_boundary[
            np.maximum(offsets[1:] - self.depth + 1, offsets[:-1])
        ] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, size, _HASH_BATCH_SIZE):
            batch_end = min(batch_start + _HASH_BATCH_SIZE, size)
            min_hashes = _sliding_minima(
                self._string_hashes(padded, batch_start, batch_end + self._places - 1),
                self._places,
            )
            positions = np.flatnonzero(
                run_start_mask(min_hashes) | is_boundary[batch_start:batch_end]
            )
            starts.append(batch_start + positions)
            anchors.append(min_hashes[positions])
        return np.concatenate(starts), mix64(np.concatenate(anchors))

    def _string_hashes(self, padded: np.ndarray, start: int, end: int) -> np.ndarray:
        words = _uint64_view(padded)[start : end + self._anchor_bytes].copy()
        hashes = np.uint64(0x2545F4914F6CDD1D)
        for offset in range(0, self._anchor_bytes, 8):
            digits = words[offset : offset + end - start]
            remaining_bytes = self._anchor_bytes - offset
            hashes ^= hashes >> 32
            hashes += (
                digits
                if remaining_bytes >= 8
                else digits & np.uint64(256**remaining_bytes - 1)
            )
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes

    def _repeated_stretches(
        self, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run index, start and end of each suffix range whose windows also occur under a smaller id.

        `runs` must be sorted by anchor.
        """
        # Padding separates the runs and lets the last digit be read as a full 64-bit word.
        stride = self._width + 8
        text = np.pad(runs["text"], [(0, 0), (0, 8)]).ravel()
        rows, suffix_offsets = explode_indices(runs["suffixes"])
        group_ids = np.cumsum(run_start_mask(runs["anchor"]), dtype=np.uint64)[rows]
        suffixes, is_group_start = find_duplicate_windows(
            text, rows * stride + suffix_offsets, group_ids, self.depth
        )

        ids = runs["id_key"][suffixes // stride]
        group_starts = np.flatnonzero(is_group_start)
        is_duplicate = np.zeros(len(text) + 1, bool)
        is_duplicate[1 + suffixes] = ids > np.repeat(
            np.minimum.reduceat(ids, group_starts),
            np.diff(group_starts, append=len(ids)),
        )
        start, end = (
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
        )
        return start // stride, start % stride, end % stride


def find_duplicate_windows(
    text: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within each group and keep those whose first `depth` bytes match another suffix in the group.

    Returns the sorted suffixes and a mask marking the start of each duplicate group. `group_ids` must be
    ascending, and `text` needs seven bytes of trailing padding. Each radix digit is as many bytes as fit
    in a 64-bit word alongside the group id.
    """
    words = _uint64_view(text)
    offset = 0
    is_group_start = run_start_mask(group_ids)
    while offset < depth and len(suffixes):
        digit_bytes = min(
            depth - offset, 7, (64 - int(group_ids[-1]).bit_length()) // 8
        )
        keys = (group_ids << (8 * digit_bytes)) | (
            words[offset:][suffixes].byteswap() >> (64 - 8 * digit_bytes)
        )
        offset += digit_bytes
        if (
            np.array_equal(run_start_mask(keys), is_group_start)
            and offset > digit_bytes
        ):
            continue
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[has_duplicate]]
        is_group_start = is_group_start[has_duplicate]
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
    return suffixes, is_group_start


def _iter_candidate_groups(runs: np.ndarray) -> Iterator[np.ndarray]:
    """Sort by anchor (the first radix pass) and yield index batches of whole groups with multiple distinct ids."""
    anchors = np.ascontiguousarray(runs["anchor"])
    order = np.argsort(anchors)
    group_starts = np.flatnonzero(run_start_mask(anchors[order]))
    ids = np.ascontiguousarray(runs["id_key"])[order]
    group_sizes = np.diff(group_starts, append=len(runs))
    has_multiple_ids = np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(
        ids, group_starts
    )
    order, offsets = order[
        np.repeat(has_multiple_ids, group_sizes)
    ], lengths_to_offsets(group_sizes[has_multiple_ids])
    return (
        order[offsets[chunk.start] : offsets[chunk.stop]]
        for chunk in chunk_slices(offsets, _SORT_BATCH_SIZE)
    )


def _uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the uint64 starting at each byte offset."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
