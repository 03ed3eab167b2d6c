r"""Vectorized pre-tokenization for byte-level BPE: find pre-token boundaries in a batch of texts without a regex.

Pre-tokens, which BPE merges independently, are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a class from a lookup table, refined by one or two code points of lookahead. Each class is a
transition function of a small finite automaton. Function composition is associative, so the state after every
code point can be computed with a parallel prefix scan that doubles its stride on each pass over the array.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with the Unicode property White_Space.
WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NUM_CLASSES = 8
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _WHITE,
    _LAST_WHITE,
    _LEADING_SPACE,
    _QUOTE_OF_ONE,
    _QUOTE_OF_TWO,
) = range(_NUM_CLASSES)

_NUM_STATES = 8
(
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_WHITE,
    _BETWEEN,
    _AFTER_SPACE,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = range(_NUM_STATES)

# The state after the first code point of a pre-token, indexed by that code point's class.
_START_STATE_BY_CLASS = (
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_WHITE,
    _BETWEEN,
    _AFTER_SPACE,
    _ONE_TO_GO,
    _TWO_TO_GO,
)


class PreTokenizer:
    """Precomputed character class and automaton tables. Build once and share across tasks."""

    def __init__(self):
        self._class_of = _build_code_point_classes()
        symbols = range(2 * _NUM_CLASSES)
        transitions = [
            tuple(_transition(state, symbol)[0] for state in range(_NUM_STATES))
            for symbol in symbols
        ]
        function_ids = _enumerate_compositions(transitions)
        self._function_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )
        self._composed = np.array(
            [
                [function_ids[_compose(first, second)] for second in function_ids]
                for first in function_ids
            ],
            np.uint8,
        )
        self._starts = np.array(
            [
                [_transition(state, symbol)[1] for symbol in symbols]
                for state in range(_NUM_STATES)
            ]
        )

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in a buffer of concatenated, valid UTF-8 texts."""
        if not len(data):
            return np.empty(0, np.int64)
        is_lead_byte = (data & 0xC0) != 0x80
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        symbols = self._symbols(data, is_lead_byte, is_text_start[:-1][is_lead_byte])
        prev_states = np.roll(self._states_after(symbols), 1)
        is_pretoken_start = np.zeros(len(data), bool)
        is_pretoken_start[is_lead_byte] = self._starts.take(
            prev_states * (2 * _NUM_CLASSES) + symbols
        )
        return np.flatnonzero(is_pretoken_start)

    def _symbols(
        self, data: np.ndarray, is_lead_byte: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return each code point's class, offset by `_NUM_CLASSES` for the first code point of a text."""
        lead_bytes = data[is_lead_byte]
        classes = self._class_of.take(lead_bytes)
        classes[np.flatnonzero(lead_bytes >= 0xC0)] = self._class_of.take(
            _decode_multibyte_code_points(data)
        )
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:]
        )
        classes[:-1] += is_last_whitespace * np.uint8(_LAST_WHITE - _WHITE)
        classes[:-1] += (is_last_whitespace & (lead_bytes[:-1] == ord(" "))) * np.uint8(
            _LEADING_SPACE - _LAST_WHITE
        )
        apostrophes = np.flatnonzero(lead_bytes == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(contraction) < len(lead_bytes)]
            for distance, letter in enumerate(contraction, 1):
                matches = matches[
                    (lead_bytes[matches + distance] == letter)
                    & ~is_text_start[matches + distance]
                ]
            classes[matches] = _QUOTE_OF_ONE if len(contraction) == 1 else _QUOTE_OF_TWO
        classes[is_text_start] += _NUM_CLASSES
        return classes

    def _states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. The scan stops once every function is constant, as its id is then its state."""
        function_ids = self._function_of.take(symbols)
        stride = 1
        while function_ids.max() >= _NUM_STATES:
            pairs = (
                function_ids[:-stride].astype(np.uint16) * len(self._composed)
                + function_ids[stride:]
            )
            function_ids[stride:] = self._composed.take(pairs)
            stride *= 2
        return function_ids


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a pre-token."""
    if symbol >= _NUM_CLASSES:
        return _START_STATE_BY_CLASS[symbol - _NUM_CLASSES], True
    if symbol == _LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if symbol in (_QUOTE_OF_ONE, _QUOTE_OF_TWO) and state in (_IN_OTHERS, _AFTER_SPACE):
        return _IN_OTHERS, False
    continues_pretoken = symbol in (_LETTER, _NUMBER, _OTHER, _WHITE) and state in (
        _START_STATE_BY_CLASS[symbol],
        _AFTER_SPACE,
    )
    return _START_STATE_BY_CLASS[symbol], not continues_pretoken


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _enumerate_compositions(transitions: list[tuple]) -> dict[tuple, int]:
    """Assign an id to every composition of the transitions, numbering the constant functions first."""
    functions = list(
        dict.fromkeys(
            [*((state,) * _NUM_STATES for state in range(_NUM_STATES)), *transitions]
        )
    )
    while new_functions := {
        _compose(*pair) for pair in product(functions, transitions)
    } - set(functions):
        functions += sorted(new_functions)
    return {function: function_id for function_id, function in enumerate(functions)}


def _decode_multibyte_code_points(data: np.ndarray) -> np.ndarray:
    """Decode the multibyte UTF-8 code points in `data`, in order."""
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_offsets].astype(np.int32)
    num_continuation_bytes = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    bits = lead_bytes & (0x3F >> num_continuation_bytes)
    for distance in (1, 2, 3):
        bits = (bits << 6) | (data.take(lead_offsets + distance, mode="clip") & 0x3F)
    return bits >> (6 * (3 - num_continuation_bytes))


def _build_code_point_classes() -> np.ndarray:
    """Build the code point class lookup table from Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000]
    characters = pa.array(list(code_points.astype("<u4").tobytes().decode("utf-32-le")))
    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _NUMBER
    classes[WHITE_SPACE] = _WHITE
    return classes
