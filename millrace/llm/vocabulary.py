"""Byte-level vocabularies and text splitting at pre-tokenization boundaries."""

import base64
from collections.abc import Sequence
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa

from millrace.llm.batches import binary_array, bytes_and_offsets, list_array

# The standard byte-level BPE pattern: contractions; letters, digits or punctuation after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def read_pieces(path: str) -> list[bytes]:
    """Read a rank file, with a base64 token and its rank on each line, and return the tokens in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted(
            (int(rank), base64.b64decode(piece))
            for piece, rank in map(bytes.split, lines)
        )
    if any(rank != expected for expected, (rank, _) in enumerate(ranked)):
        raise ValueError(f"the ranks in {path} must count from 0 without gaps")
    return [piece for _, piece in ranked]


def require_all_bytes(pieces: list[bytes]) -> None:
    """Raise ``ValueError`` unless all 256 single-byte tokens are present, as needed to encode arbitrary text."""
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")


def distinct_runs(
    texts: pa.Array, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into runs and dictionary-encode them, returning the distinct runs and each text's indices.

    A run starts at a space not followed by whitespace, or at ASCII punctuation that follows an ASCII letter. A match of
    ``SPLIT_PATTERN`` starts at each such boundary, so runs can be tokenized independently, and duplicates only once.
    Text is never split inside one of the ``special_tokens``, which must not contain spaces, or at the space before one.
    """
    may_follow_space = ~_byte_mask(
        _WHITESPACE_LEAD_BYTES + b"".join(token[:1] for token in special_tokens)
    )
    is_punctuation = _byte_mask(punctuation.encode()) & ~_byte_mask(
        b"".join(special_tokens)
    )
    data, offsets = bytes_and_offsets(texts)
    starts_run = np.zeros(len(data) + 1, bool)
    starts_run[:-2] = (data[:-1] == ord(" ")) & may_follow_space[data[1:]]
    before_punctuation = np.flatnonzero(is_punctuation[data[1:]])
    starts_run[before_punctuation + 1] = _byte_mask(ascii_letters.encode())[
        data[before_punctuation]
    ]
    starts_run[offsets - 1] = False
    starts_run[offsets] = True
    boundaries = np.flatnonzero(starts_run)
    runs = binary_array(data, boundaries).dictionary_encode()
    return runs.dictionary.cast(pa.large_string()), list_array(
        runs.indices, np.searchsorted(boundaries, offsets)
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
