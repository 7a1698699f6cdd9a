"""Pre-tokenization for byte-level BPE."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from leadtally.llm.batches import to_flat_bytes, from_flat_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASCII = [bytes([code]) for code in range(256)]
_IS_SPACE = np.array([byte.isspace() for byte in _ASCII])
_IS_LETTER = np.array([byte.isalpha() for byte in _ASCII])
_ENDS_LETTERS = np.array([byte.isascii() and not byte.isalpha() for byte in _ASCII])

# The last two UTF-8 bytes of every non-ASCII whitespace character (the highest is U+3000).
_WIDE_SPACE_ENDS = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(128, 0x3001))
    if char.isspace()
]


def split_fragments(
    texts: pa.Array, special_tokens: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-sized fragments and return them along with per-text offsets.

    Texts are split where whitespace begins and where an ASCII letter is followed by an ASCII non-letter. No match of
    :data:`SPLIT_PATTERN` crosses or looks ahead past such a boundary, so fragments can be tokenized independently.
    Strings in ``special_tokens`` are never split.
    """
    data, offsets = to_flat_bytes(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        _IS_LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 128))
    last_two_bytes = (
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    )
    is_boundary[multibyte_ends[np.isin(last_two_bytes, _WIDE_SPACE_ENDS)] + 1] = False
    for token in special_tokens:
        for match in re.finditer(re.escape(token.encode()), data):
            is_boundary[match.start() + 1 : match.end()] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
