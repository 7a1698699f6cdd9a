"""Count byte-level BPE tokens without materializing them.

The symbols of each pre-tokenized piece form a linked list, and candidate pairs are held in a heap ordered by rank and
position. Each merge removes one symbol, so the token count is the number of bytes minus the number of merges.
"""

import json
from collections.abc import Mapping
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from leadtally.errors import InputError
from leadtally.llm.batches import chunked_udf, cache_per_worker, segment_sums
from leadtally.llm.byte_level import SPLIT_PATTERN, split_fragments
from leadtally.llm.word_cache import CACHED_CHUNK_BYTES, WordCache

PairRanks = Mapping[tuple[bytes, bytes], int]


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens in each text, without truncation, using a byte-level BPE file from the ``tokenizers`` library.

    Null or empty text returns 0. A special token in the text counts as one token, and no special tokens are added.
    Pairs of equal rank merge left to right. A run of n letters takes O(n log n) time at any length. Requires no
    shuffle and reads no other column.
    """
    ranks, special_tokens = _read_tokenizer(tokenizer_path)
    get_counter = cache_per_worker(
        spark, _build_fragment_counter, (ranks, special_tokens)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        fragments, offsets = split_fragments(texts, special_tokens)
        return pa.array(segment_sums(get_counter()(fragments).to_numpy(), offsets))

    return chunked_udf(count_tokens, "bigint", CACHED_CHUNK_BYTES)(text)


def count_merges(piece: bytes, ranks: PairRanks) -> int:
    """Count the BPE merges applied to ``piece``, lowest rank first. Symbols are identified by their start offset."""
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(left: int, right: int, end: int) -> None:
        rank = ranks.get((piece[left:right], piece[right:end]))
        if rank is not None:
            heappush(heap, (rank, left, right, end))

    for position in range(size - 1):
        push_pair(position, position + 1, position + 2)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue  # Stale entry: one of the two symbols was merged after the pair was pushed.
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        n_merges += 1
        if left > 0:
            push_pair(prev_pos[left], left, end)
        if end < size:
            push_pair(left, end, next_pos[end])
    return n_merges


def _build_fragment_counter(tokenizer: tuple[PairRanks, list[str]]) -> WordCache:
    ranks, special_tokens = tokenizer
    find_pieces = regex.compile(SPLIT_PATTERN).findall
    split_on_special_tokens = regex.compile(
        "|".join(map(regex.escape, special_tokens)) or "(?!)"
    ).split

    def count_tokens(fragment: str) -> int:
        parts = split_on_special_tokens(fragment)
        pieces = [piece.encode() for part in parts for piece in find_pieces(part)]
        return (
            len(parts)
            - 1
            + sum(len(piece) - count_merges(piece, ranks) for piece in pieces)
        )

    return WordCache(
        lambda fragments: pa.array(map(count_tokens, fragments), pa.int32())
    )


def _read_tokenizer(path: str) -> tuple[PairRanks, list[str]]:
    """Load the merge ranks and the special tokens (longest first) from a tokenizer file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    splitter = spec["pre_tokenizer"] or {}
    model = spec["model"]
    plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    if not plain or spec["normalizer"] or model.get("ignore_merges"):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable bytes as themselves and all other bytes as code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(bytes(map(char_to_byte.get, symbol)) for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }
    return ranks, sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
