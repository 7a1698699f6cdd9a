"""Byte-level BPE encoding and decoding.

A segment tree over the byte positions of a piece stores the merge rank of each pair of adjacent symbols. The root is
the leftmost pair with the lowest rank, and a merge updates three leaves, so a piece of n bytes costs O(n log n).
"""

from base64 import b64decode
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from leadtally.errors import InputError
from leadtally.llm.batches import (
    to_list_array,
    chunked_udf,
    from_flat_bytes,
    lengths_to_offsets,
    cache_per_worker,
)
from leadtally.llm.byte_level import SPLIT_PATTERN, split_fragments
from leadtally.llm.word_cache import CACHED_CHUNK_BYTES, WordCache

NO_PAIR = 1 << 62


class BytePairCodec:
    """BPE column functions for a ``.tiktoken`` ranks file. They need no shuffle and only read their input column."""

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        lines = (
            line.split()
            for line in Path(ranks_file).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(f"{ranks_file} does not rank every single byte")
        self._encoder = cache_per_worker(spark, _build_fragment_encoder, ranks)
        self._vocabulary = cache_per_worker(spark, _tokens_by_id, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, with no truncation or special tokens. Null and empty texts yield no ids."""
        get_encoder = self._encoder

        def encode_texts(texts: pa.Array) -> pa.Array:
            fragments, offsets = split_fragments(texts)
            ids = get_encoder()(fragments)
            return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

        return chunked_udf(encode_texts, "array<int>", CACHED_CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result is null if the list is null or contains a null or unknown id."""
        get_vocabulary = self._vocabulary
        return chunked_udf(lambda lists: _decode(lists, get_vocabulary()), "binary")(
            ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode each text once and return its ``ids``, packed as in :func:`ids_to_bytes`, and the ``decoded`` bytes.

        With two separate column functions reading the encoder's output, Spark would run the encoder twice.
        """
        get_vocabulary = self._vocabulary

        def pack_and_decode(lists: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [_pack_token_ids(lists), _decode(lists, get_vocabulary())],
                ["ids", "decoded"],
            )

        return chunked_udf(pack_and_decode, "struct<ids: binary, decoded: binary>")(
            self.encode(text)
        )


def ids_to_bytes(ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the token file format. A null list is treated as empty."""
    return chunked_udf(_pack_token_ids, "binary")(ids)


def encode_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a single match of the split pattern as token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    # Leaf ``size + position`` stores rank * size + position, so rank ties resolve to the leftmost pair.
    def pair_key(start: int, end: int) -> int:
        rank = ranks.get(piece[start:end])
        return NO_PAIR if rank is None else rank * size + start

    def update_leaf(position: int, min_key: int) -> None:
        node = size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    tree = (
        [NO_PAIR] * size
        + [pair_key(position, position + 2) for position in range(size - 1)]
        + [NO_PAIR]
    )
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != NO_PAIR:
        left = tree[1] % size
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        update_leaf(right, NO_PAIR)
        if left > 0:
            update_leaf(prev_pos[left], pair_key(prev_pos[left], end))
        update_leaf(left, pair_key(left, next_pos[end]) if end < size else NO_PAIR)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _build_fragment_encoder(ranks: Mapping[bytes, int]) -> WordCache:
    find_pieces = regex.compile(SPLIT_PATTERN).findall

    def encode(fragment: str) -> list[int]:
        return [
            token_id
            for piece in find_pieces(fragment)
            for token_id in encode_piece(piece.encode(), ranks)
        ]

    return WordCache(
        lambda fragments: pa.array(map(encode, fragments), pa.list_(pa.int32()))
    )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _decode(lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    flat_ids, offsets = _flatten(lists)
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    return pc.if_else(
        lists.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
    )


def _pack_token_ids(lists: pa.Array) -> pa.Array:
    flat_ids, offsets = _flatten(lists)
    return from_flat_bytes(flat_ids.astype("<u4"), 4 * offsets, pa.binary())


def _flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
