"""Column functions for word shingles and MinHash signatures."""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from leadtally.llm.batches import (
    to_list_array,
    chunked_udf,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

# Small enough to keep a chunk's hashes in the CPU cache across all MinHash permutations.
SKETCH_CHUNK_BYTES = 256 << 10


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the full text's ``shingles`` as 64-bit hashes, with a ``set_digest`` that is the same for equal sets.

    Shingles are distinct n-grams of ``shingle_size`` words, with A-Z lowercased. A shorter text produces one shingle,
    and a text that is null or has no words produces none.
    """

    def compute(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(texts, shingle_size)
        fields = [
            _compute_set_digests(hashes, offsets),
            to_list_array(hashes.view(np.int64), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["set_digest", "shingles"])

    return chunked_udf(
        compute,
        "struct<set_digest: binary, shingles: array<bigint>>",
        SKETCH_CHUNK_BYTES,
    )(text)


def minhash_sketch(
    text: Column | str, shingle_size: int, n_permutations: int
) -> Column:
    """Return a text's ``n_shingles``, ``set_digest`` (as in :func:`shingle_set`) and MinHash ``signature``.

    Each signature element encodes both the permutation and its minimum hash, so it can serve as a posting list key.
    """
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)) | np.uint64(
        1
    )

    def compute(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        signatures = to_list_array(
            (min_hashes ^ multipliers).ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * n_permutations),
        )
        fields = [pa.array(sizes), _compute_set_digests(hashes, offsets), signatures]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "set_digest", "signature"]
        )

    schema = "struct<n_shingles: bigint, set_digest: binary, signature: array<bigint>>"
    return chunked_udf(compute, schema, SKETCH_CHUNK_BYTES)(text)


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        blake2b(hashes[start:stop], digest_size=16).digest()
        for start, stop in pairwise(offsets)
    ]
    return pa.array(digests, pa.binary())


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(
        np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    )
    doc_indices = offsets_to_segment_ids(offsets)
    shingle_starts = (
        word_offsets[doc_indices] + np.arange(len(doc_indices)) - offsets[doc_indices]
    )
    doc_ends = word_offsets[doc_indices + 1]

    hashes = word_hashes[shingle_starts]
    for step in range(1, shingle_size):
        extended_hashes = mix64(hashes) + word_hashes.take(
            shingle_starts + step, mode="clip"
        )
        hashes = np.where(shingle_starts + step < doc_ends, extended_hashes, hashes)
    hashes = mix64(hashes)

    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]
