"""Byte-level BPE vocabularies, loaded from tiktoken rank files or Hugging Face tokenizers JSON files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# JSON vocabularies encode these bytes as themselves and map the rest to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token bytes by id, and the BPE merge pairs. The lowest-ranked applicable merge is applied first."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    id_of_rank: np.ndarray
    # Whether a pre-tokenized piece in the vocabulary is emitted as one token, even if no merges produce it.
    takes_whole_pieces: bool

    def __len__(self) -> int:
        return len(self.tokens)


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.tiktoken` or `.json` file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )
    if path.suffix == ".json":
        return _vocabulary_from_json(json.loads(path.read_bytes()))
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def vocabulary_from_ranks(token_to_id: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary where two tokens merge if their concatenation is a token, using its id as the merge rank."""
    merges = [
        (token_to_id[token[:split_index]], token_to_id[token[split_index:]], rank)
        for token, rank in token_to_id.items()
        for split_index in range(1, len(token))
        if token[:split_index] in token_to_id and token[split_index:] in token_to_id
    ]
    return _vocabulary(
        token_to_id,
        merges,
        list(range(max(token_to_id.values()) + 1)),
        takes_whole_pieces=True,
    )


def _vocabulary_from_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or tokenizer["normalizer"]
        or "merges" not in model
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or a prefix space is supported"
        )
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    code_point_to_byte = {
        256 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    vocab = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return _vocabulary(
        {
            token.translate(code_point_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        },
        [(vocab[left], vocab[right], rank) for rank, (left, right) in enumerate(pairs)],
        [vocab[left + right] for left, right in pairs],
        takes_whole_pieces=model.get("ignore_merges", False),
    )


def _vocabulary(
    token_to_id: dict[bytes, int],
    merges: list[tuple],
    rank_to_id: list[int],
    takes_whole_pieces: bool,
) -> Vocabulary:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    merge_table = np.array(merges, np.int32).reshape(-1, 3)
    return Vocabulary(
        tokens=pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        ),
        byte_ids=np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        pairs=merge_table[:, :2],
        pair_ranks=merge_table[:, 2],
        id_of_rank=np.array(rank_to_id, np.int32),
        takes_whole_pieces=takes_whole_pieces,
    )
