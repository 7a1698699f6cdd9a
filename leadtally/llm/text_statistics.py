"""Word, symbol and repetition counts used by the basic quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from leadtally.llm.batches import (
    chunked_udf,
    iter_chunk_slices,
    to_flat_bytes,
    hash_words,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
CHUNK_BYTES = 256 << 10
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_statistics(text: Column | str) -> Column:
    """Compute statistics over each full text. Words are split on ASCII whitespace, and null text yields all zeros.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters that belong to :data:`SYMBOLS`.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a repeated word trigram, including its first occurrence.
    """
    schema = ", ".join(f"{name}: bigint" for name in FIELDS)
    return chunked_udf(_statistics_struct, f"struct<{schema}>", CHUNK_BYTES)(text)


def batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the :func:`text_statistics` counts keyed by field name, for code already running inside a task."""
    counts = pa.concat_arrays(
        [
            _statistics_struct(texts[chunk])
            for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        ]
    )
    return {name: counts.field(name).to_numpy() for name in FIELDS}


def _statistics_struct(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    data, byte_offsets = to_flat_bytes(texts)
    columns = [
        np.diff(offsets),
        segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), byte_offsets)),
        [
            _count_duplicate_lines(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        segment_sums(
            _in_repeated_window(hash_words(words), offsets_to_segment_ids(offsets)),
            offsets,
        ),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], FIELDS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(word_hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[WINDOW_WORDS - 1 :] == doc_indices[: 1 - WINDOW_WORDS]
    )
    window_hashes = doc_indices[starts].astype(np.uint64)
    for step in range(WINDOW_WORDS):
        window_hashes = mix64(window_hashes) + word_hashes[starts + step]
    window_ids = pc.dictionary_encode(window_hashes).indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(doc_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return is_covered
