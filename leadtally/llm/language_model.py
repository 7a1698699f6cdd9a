"""Byte-level n-gram language models with interpolated modified Kneser-Ney smoothing, trained with Spark.

Byte-level models need no tokenizer and work for any script. Each context has at most 256 continuations, so estimation
has no hot keys. An n-gram is packed into one integer, with its first byte in the lowest bits. No entries are pruned.
Entries are stored in sorted arrays keyed by 64-bit hash. The most frequent entries, up to a fixed limit, are broadcast;
the rest are sharded and joined with the lookups that miss the broadcast table. See Chen and Goodman, "An empirical
study of smoothing techniques for language modeling", 1998.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    to_flat_bytes,
    mix64,
    lengths_to_offsets,
    releasing_memory,
    arrow_batch_limit,
)
from leadtally.llm.frames import count_at_most
from leadtally.operators.joins import broadcast_if_small
from leadtally.scratch import stage

ORDER = 5
MAX_ORDER = 7
MAX_BROADCAST_ENTRIES = 2_000_000
MAX_FILTER_WORDS = 2_000_000
ENTRIES_PER_SHARD = 4096
BLOCK_BYTES = 1 << 20

# Start and end of text markers. Neither byte occurs in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"
ALPHABET = 256

# Log values are fixed-point integers at this scale, so that sums do not depend on summation order.
UNITS_PER_NAT = 1 << 20
UNIFORM_LOG_PROB = round(-log(ALPHABET) * UNITS_PER_NAT)

_NGRAM, _CONTEXT = 0, 1 << 60
_LENGTH_SHIFT = 56
_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KneserNeyModels:
    """A collection of models of the same order, keyed by a 64-bit ``model_id`` that should itself be a hash.

    ``frequent`` holds sorted keys, their weights (an n-gram's log probability or a context's log back-off), and a Bloom
    filter that avoids most shard lookups for absent keys. Each row of ``shards`` holds sorted ``keys`` and their
    ``gains``: an n-gram's log probability increase over the backed-off estimate, or a context's log back-off. Gains are
    additive, so shards can be queried independently.
    """

    order: int
    frequent: Broadcast
    shards: DataFrame
    n_shards: int

    def score(self, texts: DataFrame) -> DataFrame:
        """Score each text, replacing ``model_id`` and ``text`` with ``n_symbols`` and ``log_perplexity``.

        ``n_symbols`` is the byte count plus one for the end marker. Null text is treated as empty. A model with no
        training data assigns uniform probability to all bytes.
        """
        rows = texts.select(
            F.struct(*(f"`{name}`" for name in texts.columns if name != "text")).alias(
                "doc"
            ),
            _build_frequent_ngram_scorer(self.frequent, self.order)(
                "model_id", "text"
            ).alias("found"),
        )
        with arrow_batch_limit(texts.sparkSession):
            base_scores = stage(
                rows.select(
                    "doc", "found.*", F.monotonically_increasing_id().alias("row")
                )
            )

        lookups = base_scores.select("row", F.inline("unanswered")).withColumn(
            "shard", F.pmod("key", F.lit(self.n_shards))
        )
        joined = lookups.join(self.shards, "shard").withColumn(
            "place", count_at_most(F.col("keys"), F.col("key")) - 1
        )
        gain = F.when(
            F.get("keys", "place") == F.col("key"),
            F.get("gains", "place") * F.col("times"),
        )
        shard_gains = joined.groupBy("row").agg(F.sum(gain).alias("rest"))

        log_likelihood = (
            F.col("likelihood") + F.coalesce("rest", F.lit(0))
        ) / UNITS_PER_NAT
        scored_doc = F.col("doc").withField("n_symbols", F.col("n_symbols"))
        scored_doc = scored_doc.withField(
            "log_perplexity", -log_likelihood / F.col("n_symbols")
        )
        return (
            base_scores.join(shard_gains, "row", "left")
            .select(scored_doc.alias("doc"))
            .select("doc.*")
            .drop("model_id")
        )


@releasing_memory()
def fit_kneser_ney(
    texts: DataFrame,
    order: int = ORDER,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    teaches: Callable[[pa.Array], np.ndarray] | None = None,
) -> KneserNeyModels:
    """Fit one model per ``model_id`` on all bytes of the ``text`` column.

    ``max_broadcast_entries`` limits the broadcast size (12 bytes per entry) and does not affect scores. ``teaches``
    optionally returns a boolean mask of the texts in a batch to train on. It runs inside the counting task because a
    separate filter would start a second Python worker.
    """
    if not 2 <= order <= MAX_ORDER:
        raise InputError(f"the order must be between 2 and {MAX_ORDER}")
    count_ngrams = partial(_count_ngrams, order=order, teaches=teaches)
    raw_counts = texts.select("model_id", "text").mapInArrow(
        count_ngrams, "model_id bigint, gram bigint, uses bigint"
    )
    with arrow_batch_limit(texts.sparkSession):
        adjusted = _adjusted_counts(raw_counts, order)
    entries = stage(_interpolate(stage(_discount(adjusted)), order))

    bucket = F.floor(F.log2("uses"))
    histogram = sorted(entries.groupBy(bucket).count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in histogram], dtype=np.int64)
    is_frequent = bucket.isin(
        [
            level
            for (level, _), total in zip(histogram, running_totals)
            if total <= max_broadcast_entries
        ]
    )
    frequent = (
        entries.filter(is_frequent).select("key", "weight").toArrow().sort_by("key")
    )

    rare = entries.filter(~is_frequent)
    n_rare = sum(size for _, size in histogram) - frequent.num_rows
    n_shards = n_rare // ENTRIES_PER_SHARD + 1
    shards = (
        rare.groupBy(F.pmod("key", F.lit(n_shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "gain"))).alias("entries"))
        .select(
            "shard",
            F.col("entries.key").alias("keys"),
            F.col("entries.gain").alias("gains"),
        )
    )
    arrays = (
        *(column.to_numpy() for column in frequent.columns),
        _build_bloom_filter(rare, min(n_rare + 1, MAX_FILTER_WORDS)),
    )
    return KneserNeyModels(
        order,
        texts.sparkSession.sparkContext.broadcast(arrays),
        stage(shards),
        n_shards,
    )


def _build_bloom_filter(entries: DataFrame, n_words: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each key sets a few bits in a single 64-bit word."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        entries.groupBy(F.pmod("key", F.lit(n_words)))
        .agg(F.expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


def _bloom_might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS]
    )
    return bloom_filter[keys % len(bloom_filter)] & masks == masks


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's raw frequency (``uses``) and adjusted ``count``.

    ``count`` is the raw frequency at the highest order, and the number of distinct preceding bytes at lower orders.
    """
    top_order = stage(
        raw_counts.groupBy("model_id", "gram").agg(F.sum("uses").alias("uses"))
    )
    suffixes = top_order.withColumn(
        "n", F.explode(F.lit(list(range(1, order))))
    ).selectExpr(
        "model_id",
        "n",
        "uses",
        f"shiftright(gram, 8 * ({order} - n)) AS gram",
        f"shiftright(gram, 8 * ({order} - n - 1)) & 255 AS byte_before",
    )
    # Track distinct bytes in a bitset of four 64-bit words to keep this a plain hash aggregate with one shuffle.
    bitset_exprs = (
        f"bit_or(if(byte_before div 64 = {i}, shiftleft(1L, int(byte_before)), 0L))"
        for i in range(4)
    )
    n_distinct = sum(F.bit_count(F.expr(word_expr)) for word_expr in bitset_exprs)
    lower_orders = suffixes.groupBy("model_id", "n", "gram").agg(
        n_distinct.alias("count"), F.sum("uses").alias("uses")
    )
    return top_order.withColumns(
        {"n": F.lit(order), "count": F.col("uses")}
    ).unionByName(stage(lower_orders))


def _discount(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``own``) and its context's ``back_off`` weight."""
    count_of_counts = [F.count_if(F.col("count") == count) for count in range(5)]
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * ratio * F.try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    discounts = counts.groupBy("model_id", "n").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    with_discounts = counts.join(
        broadcast_if_small(discounts), ["model_id", "n"]
    ).withColumns(
        {
            "context": _ngram_context(),
            "level": F.least("count", F.lit(3)).cast("int") - 1,
        }
    )
    context_window = Window.partitionBy("model_id", "n", "context")
    total = F.sum("count").over(context_window)
    discount_mass = sum(
        F.count_if(F.col("level") == i).over(context_window) * F.col("discounts")[i]
        for i in range(3)
    )
    return with_discounts.select(
        "model_id",
        "n",
        "gram",
        "uses",
        ((F.col("count") - F.get("discounts", "level")) / total).alias("own"),
        (discount_mass / total).alias("back_off"),
        F.when(
            F.col("gram") == F.min("gram").over(context_window),
            F.sum("uses").over(context_window),
        ).alias("context_uses"),
    )


def _interpolate(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate each order with the one below, and return each entry's ``key``, ``uses``, ``weight`` and ``gain``."""
    levels = [discounted.filter("n = 1").withColumn("lower", F.lit(1 / ALPHABET))]
    probability = F.col("own") + F.col("back_off") * F.col("lower")
    for n in range(2, order + 1):
        lower_order = levels[-1].select(
            "model_id", F.col("gram").alias("suffix"), probability.alias("lower")
        )
        level = discounted.filter(F.col("n") == n).withColumn(
            "suffix", F.shiftright("gram", 8)
        )
        levels.append(level.join(lower_order, ["model_id", "suffix"]).drop("suffix"))

    def scaled_log(value: Column | str) -> Column:
        return F.rint(F.log(value) * UNITS_PER_NAT).cast("int")

    def build_entry(
        kind: int, ngram: Column, freq_col: str, weight: Column, gain: Column
    ) -> Column:
        code = ngram + F.shiftleft(F.col("n").cast("bigint"), _LENGTH_SHIFT) + kind
        return F.struct(
            code.alias("code"),
            F.col(freq_col).alias("uses"),
            weight.alias("weight"),
            gain.alias("gain"),
        )

    log_back_off = scaled_log("back_off")
    entry_pair = F.array(
        build_entry(
            _NGRAM,
            F.col("gram"),
            "uses",
            scaled_log(probability),
            scaled_log(probability) - log_back_off - scaled_log("lower"),
        ),
        build_entry(
            _CONTEXT, _ngram_context(), "context_uses", log_back_off, log_back_off
        ),
    )
    entries = (
        reduce(DataFrame.unionByName, levels)
        .select("model_id", F.inline(entry_pair))
        .filter("uses IS NOT NULL")
    )

    @F.arrow_udf("bigint")
    def hash_key(model_ids: pa.Array, codes: pa.Array) -> pa.Array:
        return pa.array(_keys(model_ids.to_numpy(), codes.to_numpy()))

    return entries.select(
        hash_key("model_id", "code").alias("key"), "uses", "weight", "gain"
    )


def _ngram_context() -> Column:
    """Return the n-gram's context: all bytes except the last."""
    return F.expr("gram & (shiftleft(1L, 8 * n - 8) - 1)")


def _keys(model_id: np.ndarray | np.int64, codes: np.ndarray) -> np.ndarray:
    return mix64((codes ^ model_id).view(np.uint64)).view(np.int64)


def _ngram_blocks(
    texts: pa.Array, rows: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks of (row indices, n-grams) for ``rows``, with one n-gram per byte and end marker."""
    texts = texts.take(rows).cast(pa.binary()).fill_null(b"")
    for chunk in iter_chunk_slices(texts, BLOCK_BYTES * 4):
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(BEGIN * (order - 1), texts[chunk], END, b"")
        )
        windows = np.ndarray(
            len(data),
            "<i8",
            np.concatenate([data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )
        within_text = np.ones(len(data), bool)
        within_text[offsets[1:, None] - np.arange(1, order)] = False
        for start in range(0, len(data), BLOCK_BYTES):
            block = slice(start, start + BLOCK_BYTES)
            row_ids = np.repeat(
                rows[chunk], np.diff(offsets.clip(block.start, block.stop))
            )
            yield row_ids[within_text[block]], (
                windows[block] & ((1 << 8 * order) - 1)
            )[within_text[block]]


def _rows_by_model(model_ids: pa.Array) -> Iterator[tuple[np.int64, np.ndarray]]:
    sort_indices = np.argsort(model_ids.to_numpy(), kind="stable")
    unique_ids, starts = np.unique(
        model_ids.to_numpy()[sort_indices], return_index=True
    )
    return zip(unique_ids, np.split(sort_indices, starts[1:]))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    order: int,
    teaches: Callable[[pa.Array], np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        train_mask = teaches(batch["text"]) if teaches else np.ones(len(batch), bool)
        for model_id, rows in _rows_by_model(batch["model_id"]):
            for _, ngrams in _ngram_blocks(
                batch["text"], rows[train_mask[rows]], order
            ):
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "model_id": np.full(len(unique_ngrams), model_id),
                        "gram": unique_ngrams,
                        "uses": counts,
                    }
                )


def _build_frequent_ngram_scorer(
    frequent: Broadcast, order: int
) -> Callable[[str, str], Column]:
    """Build a UDF that sums a text's broadcast weights and lists the missing keys to look up in the shards."""

    @F.arrow_udf(
        "struct<n_symbols: bigint, likelihood: bigint, unanswered: array<struct<key: bigint, times: bigint>>>"
    )
    def score(model_ids: pa.Array, texts: pa.Array) -> pa.Array:
        log_likelihood = np.zeros(len(texts), np.int64)
        lookup_blocks = [np.empty((3, 0), np.int64)]
        for model_id, rows in _rows_by_model(model_ids):
            for row_ids, ngrams in _ngram_blocks(texts, rows, order):
                encoded = pc.dictionary_encode(ngrams)
                ngram_ids = encoded.indices.to_numpy()
                unique_ngrams = encoded.dictionary.to_numpy()
                log_probs, missing_keys = _back_off(
                    *frequent.value, model_id, unique_ngrams, order
                )
                log_likelihood += np.bincount(
                    row_ids, log_probs[ngram_ids], len(texts)
                ).astype(np.int64)

                miss_indices = np.flatnonzero(missing_keys.any(axis=1)[ngram_ids])
                pairs, counts = np.unique(
                    row_ids[miss_indices] << 32 | ngram_ids[miss_indices],
                    return_counts=True,
                )
                keys = missing_keys[pairs & 0xFFFFFFFF]
                pair_idx, column_idx = np.nonzero(keys)
                lookup_blocks.append(
                    np.stack(
                        [
                            pairs[pair_idx] >> 32,
                            keys[pair_idx, column_idx],
                            counts[pair_idx],
                        ]
                    )
                )

        lookups = np.concatenate(lookup_blocks, axis=1)
        row_ids, keys, counts = np.ascontiguousarray(
            lookups[:, np.argsort(lookups[0], kind="stable")]
        )
        requests = pa.StructArray.from_arrays([keys, counts], ["key", "times"])
        fields = {
            "n_symbols": pc.binary_length(texts)
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + 1,
            "likelihood": log_likelihood,
            "unanswered": to_list_array(
                requests, lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return score


def _back_off(
    keys: np.ndarray,
    weights: np.ndarray,
    bloom_filter: np.ndarray,
    model_id: np.int64,
    ngrams: np.ndarray,
    order: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Back off each n-gram to shorter suffixes until one is found in the broadcast arrays.

    Returns, for each n-gram, the summed weights and a zero-padded row of missing keys that may be in the shards.
    """
    log_probs = np.zeros(len(ngrams), np.int64)
    missing_keys = np.zeros((len(ngrams), 2 * order), np.int64)

    def probe(pending: np.ndarray, codes: np.ndarray, column: int) -> np.ndarray:
        query_keys = _keys(model_id, codes)
        # Searching in ascending order keeps the upper levels of the binary search in the CPU cache.
        sorted_queries, inverse = np.unique(query_keys, return_inverse=True)
        positions = np.searchsorted(keys, sorted_queries)[inverse]
        hit = positions < len(keys)
        hit[hit] = keys[positions[hit]] == query_keys[hit]
        log_probs[pending[hit]] += weights[positions[hit]]
        missing_keys[pending[~hit], column] = query_keys[~hit] * _bloom_might_contain(
            bloom_filter, query_keys[~hit]
        )
        return pending[~hit]

    pending = np.arange(len(ngrams))
    for n in range(order, 0, -1):
        length_tag = n << _LENGTH_SHIFT
        suffixes = ngrams >> 8 * (order - n)
        pending = probe(pending, suffixes[pending] + length_tag + _NGRAM, 2 * n - 1)
        probe(
            pending,
            (suffixes[pending] & ((1 << 8 * n - 8) - 1)) + length_tag + _CONTEXT,
            2 * n - 2,
        )
    log_probs[pending] += UNIFORM_LOG_PROB
    return log_probs, missing_keys
