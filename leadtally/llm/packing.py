"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g tokens of remaining capacity. Each piece is placed to minimise the sum
of N(g) squared. This keeps many different gap sizes available, so later pieces tend to find an exact fit. See
Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from leadtally.errors import InputError
from leadtally.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    from_flat_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    cache_per_worker,
)
from leadtally.llm.byte_level import split_fragments
from leadtally.llm.word_cache import CACHED_CHUNK_BYTES, WordCache
from leadtally.scratch import stage

CAPACITY = 2048
PIECES_PER_SHARD = 8192

_TOKENIZER_PROBE_TEXT = "One, TWO \n three's 4th-rate (Words)."


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split documents over ``capacity`` into pieces of that size.

    ``tokenizer_file`` must define a ``tokenizers`` tokenizer that ignores case and whitespace and splits off
    punctuation, so each distinct word needs encoding only once. Returns ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids`` as little-endian unsigned 32-bit integers; other columns are dropped. A null or empty text
    produces only ``end_id``. Null and duplicate document ids pass through unchanged.
    """
    definition, special_tokens = _read_tokenizer(tokenizer_file)
    get_encoder = cache_per_worker(docs.sparkSession, _build_word_encoder, definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], CACHED_CHUNK_BYTES)
        ):
            words, word_offsets = _split_normalised_words(rows["text"], special_tokens)
            tokens = get_encoder()(words)
            token_offsets = tokens.offsets.to_numpy()[word_offsets]
            ids = np.insert(tokens.values.to_numpy(), token_offsets[1:], end_id).astype(
                "<u4"
            )
            doc_lengths = np.diff(token_offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_index = offsets_to_segment_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            length = np.minimum(
                doc_lengths[doc_index] - piece_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": length,
                    "ids": from_flat_bytes(
                        ids, 4 * lengths_to_offsets(length), pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, replacing columns with those names.

    Rows must have a ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``. They are hash-partitioned
    into shards of about ``pieces_per_shard`` rows, each a representative sample of the lengths, and every shard is
    packed independently. Ties are broken by id, so the result does not depend on input partitioning. Duplicate rows
    are each packed.
    """
    staged = stage(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, ceil(staged.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_index, offset = pack_bins(rows["length"].to_numpy(), capacity)
        sequence_id = bin_index * n_shards + key[0].as_py()
        return rows.append_column("sequence_id", pa.array(sequence_id)).append_column(
            "offset", pa.array(offset)
        )

    schema = (
        StructType(list(staged.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return staged.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order.

    Null and duplicate document ids keep their positions, other columns are dropped, and empty input produces empty
    output.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack a finite list of items, and return the bin and offset of each.

    The online algorithm opens spare bins for future items. Once all items are placed, the partially filled bins are
    repacked by the same algorithm without spare bins, and that result is used if it needs fewer bins.
    """
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    in_open_bin = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = pack_sum_of_squares(
        lengths[in_open_bin], capacity, spare_bins=False
    )
    if len(np.unique(new_bins)) < len(np.unique(bins[in_open_bin])):
        bins[in_open_bin], offsets[in_open_bin] = bins.max() + 1 + new_bins, new_offsets
    return bins, offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, spare_bins: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order, and return the bin and offset of each. Ties are broken by tightest fit.

    Without ``spare_bins``, a new bin is opened only when an item fits in no open bin.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise InputError(f"every length must be between 1 and {capacity}")
    open_bins: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a bin at each gap size. Full and unopened bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 0 if spare_bins else 4 * len(lengths), 0

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    for item_index, length in enumerate(lengths.tolist()):
        remaining_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = remaining_gap + length
        if gap == capacity:
            bin_index, n_bins = n_bins, n_bins + 1
        else:
            bin_index = open_bins[gap].pop()
            update_costs(gap)
        if remaining_gap:
            open_bins[remaining_gap].append(bin_index)
            update_costs(remaining_gap)
        bins[item_index], offsets[item_index] = bin_index, capacity - gap
    return bins, offsets


def _split_normalised_words(
    texts: pa.Array, special_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into left-trimmed, ASCII-lowercased words, and return them with each text's offsets.

    Lowercasing is skipped if the batch contains combining accents, since some compose with only one case of a letter.
    """
    fragments, offsets = split_fragments(texts, special_tokens)
    words = pc.ascii_ltrim_whitespace(fragments)
    has_accents = pc.any(pc.match_substring_regex(texts, "[\u0300-\u036f]")).as_py()
    return words if has_accents else pc.ascii_lower(words), offsets


def _read_tokenizer(path: str) -> tuple[str, list[str]]:
    """Return the tokenizer's definition and special tokens, after validating word-by-word encoding on a probe text."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [_TOKENIZER_PROBE_TEXT, *special_tokens, *map(str.upper, special_tokens)]
    )
    words, _ = _split_normalised_words(pa.array([probe]), special_tokens)
    word_encoding = tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    if word_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise InputError(f"{path} cannot be applied word by word")
    return tokenizer.to_str(), special_tokens


def _build_word_encoder(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)

    def encode(words: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    def encode_in_batches(words: list[str], batch_size: int = 1000) -> pa.Array:
        return pa.concat_arrays(
            [
                encode(words[i : i + batch_size])
                for i in range(0, len(words) + 1, batch_size)
            ]
        )

    return WordCache(encode_in_batches)
