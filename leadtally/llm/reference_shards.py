"""Partition a corpus into bounded reference shards so that identical word windows are always co-located in a shard.

Matching every document against every shard would be quadratic in corpus size. Instead, each window is assigned an
anchor: its word n-gram with the smallest hash (a minimizer; Roberts et al., 2004). Identical windows have the same
anchor, and adjacent windows usually share one, forming a segment. A segment with a unique anchor contains no
duplicates. Every other segment is routed to one shard, using the first of these partition keys that is not skewed:

1. Its anchor's home, one of the text regions that contain the anchor. This keeps a copied passage contiguous.
2. Its anchor, which spreads a large cluster of near-duplicates across shards.
3. Its content. The first segment with that content also routes each of its windows by that window's hash.

A shard's reference contains only the first occurrence of each distinct segment, so duplicates do not increase its
size. Hashes are used only for routing; matches are always determined by comparing words.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from leadtally.llm.frames import broadcast_keys_if_small
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import Stage, passing_stages

DOCUMENT_COLUMNS = ("doc", "content")
POSITION_COLUMNS = (*DOCUMENT_COLUMNS, "start")
POSITION_SCHEMA = "doc bigint, content bigint, start bigint"

ANCHOR_SHARE = 0.4
HOME_SIZE_WINDOWS = 2048
HASH_CHUNK_BYTES = 512 << 10
SHARD_BY_WINDOW = -1

_LOW_BITS = np.uint64(0xFFFFFFFF)


def shard_passages(
    texts: DataFrame, window: int, shard_words: int, stage: Stage
) -> DataFrame:
    """Extract every passage that may contain a repeated window and assign the ``shard`` to match it against.

    ``texts`` contains ``text`` and the :data:`DOCUMENT_COLUMNS`, which define document order. Each output row has the
    :data:`POSITION_COLUMNS`, a word count (``words``), the passage ``text``, and a ``reference`` membership flag.
    """
    with passing_stages(texts.sparkSession) as temp_stage:
        schema = f"{POSITION_SCHEMA}, windows bigint, anchor bigint, digest bigint"
        candidates = stage(
            _assign_anchor_homes(
                temp_stage(
                    texts.mapInArrow(partial(_extract_segments, window=window), schema)
                )
            )
        )

    segment_key = ["home", "anchor", "digest", "windows"]
    distinct_segments = stage(
        summarize(
            candidates,
            segment_key,
            first=F.min(F.struct(*POSITION_COLUMNS)),
            copies=F.count("*"),
        )
    )
    distinct_segments = _assign_shard_units(
        distinct_segments.withColumn("words", F.col("windows") + window - 1),
        shard_words // 2,
        stage,
    )
    routed_words = F.col("words") + F.when(
        F.col("crowded"), F.col("windows") * window
    ).otherwise(0)
    n_shards = (
        distinct_segments.agg(F.sum(routed_words)).first()[0] or 0
    ) // shard_words + 1
    assignments = _group_segments_by_shard(
        candidates,
        distinct_segments.withColumn(
            "shard", F.pmod(F.xxhash64("unit"), F.lit(n_shards))
        ),
    )

    schema = (
        f"{POSITION_SCHEMA}, shard bigint, reference boolean, words bigint, text string"
    )
    extract_passages = partial(_extract_passages, window=window, n_shards=n_shards)
    return stage(
        lookup(texts, assignments, DOCUMENT_COLUMNS, "inner").mapInArrow(
            extract_passages, schema
        )
    )


def _assign_anchor_homes(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once and add the anchor's ``home`` region."""
    region_hash = F.xxhash64("content", F.expr(f"start div {HOME_SIZE_WINDOWS}"))
    anchors = summarize(
        segments, ["anchor"], home=F.min(region_hash), segments=F.count("*")
    )
    return lookup(
        segments, anchors.filter("segments > 1").drop("segments"), ["anchor"], "inner"
    )


def _assign_shard_units(
    distinct_segments: DataFrame, max_words: int, stage: Stage
) -> DataFrame:
    """Assign each distinct segment a partition key (``unit``) and flag skewed anchors (``crowded``)."""
    key_sizes = summarize(
        distinct_segments.withColumn("unit", F.explode(F.array("home", "anchor"))),
        ["unit"],
        words=F.sum("words"),
    )
    skewed_keys = broadcast_keys_if_small(
        stage(key_sizes.filter(F.col("words") > max_words).select("unit"))
    )
    for key in ("home", "anchor"):
        distinct_segments = lookup(
            distinct_segments,
            skewed_keys.toDF(key).withColumn(f"crowded_{key}", F.lit(True)),
            [key],
        )
    partition_key = F.coalesce(
        *(F.when(F.isnull(f"crowded_{key}"), F.col(key)) for key in ("home", "anchor")),
        "digest",
    )
    routing_columns = [
        partition_key.alias("unit"),
        F.isnotnull("crowded_anchor").alias("crowded"),
    ]
    return distinct_segments.select(
        "anchor", "digest", "first", "copies", "windows", "words", *routing_columns
    )


def _group_segments_by_shard(
    candidates: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Collect each document's segment-to-shard assignments, sorted by position."""
    is_first = F.struct(*POSITION_COLUMNS) == F.col("first")
    segment_shard = F.when(~F.col("crowded") | (F.col("copies") > 1), F.col("shard"))
    shards = F.array_compact(
        F.array(segment_shard, F.when(F.col("crowded") & is_first, SHARD_BY_WINDOW))
    )
    routed = lookup(
        candidates, distinct_segments.drop("windows"), ["anchor", "digest"], "inner"
    ).select(
        *POSITION_COLUMNS,
        "windows",
        F.explode(shards).alias("shard"),
        is_first.alias("reference"),
    )
    assignment = F.struct("start", "windows", "shard", "reference")
    return summarize(
        routed, DOCUMENT_COLUMNS, visits=F.sort_array(F.collect_set(assignment))
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(round(ANCHOR_SHARE * window), 1)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], HASH_CHUNK_BYTES)
    ):
        words, offsets = split_words(docs["text"])
        doc_indices = offsets_to_segment_ids(offsets)
        starts = np.flatnonzero(
            np.arange(len(doc_indices)) + window <= offsets[doc_indices + 1]
        )
        if not len(starts):
            continue

        ngram_hashes = _sliding_window_reduce(
            hash_words(words), 1, anchor_words, _combine_hashes
        )
        sort_keys = (mix64(ngram_hashes) & ~_LOW_BITS) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_window_reduce(
            sort_keys, 1, window - anchor_words + 1, np.minimum
        )
        anchor_positions = (minimizers[starts] & _LOW_BITS).astype(np.int64)
        segment_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        digests = np.add.reduceat(
            mix64(
                _sliding_window_reduce(
                    ngram_hashes, anchor_words, window, _combine_hashes
                )[starts]
            ),
            segment_starts,
        )

        segment_docs = doc_indices[starts[segment_starts]]
        yield pa.record_batch(
            {
                **{name: docs[name].take(segment_docs) for name in DOCUMENT_COLUMNS},
                "start": starts[segment_starts] - offsets[segment_docs],
                "windows": np.diff(segment_starts, append=len(starts)),
                "anchor": ngram_hashes[anchor_positions[segment_starts]].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent windows with the same shard and reference flag into passages."""
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], HASH_CHUNK_BYTES)
    ):
        words, offsets = split_words(docs["text"])
        start, windows, shard, reference = (
            field.to_numpy(False) for field in docs["visits"].flatten().flatten()
        )
        doc_indices = pc.list_parent_indices(docs["visits"]).to_numpy()

        positions = _concat_ranges(offsets[doc_indices] + start, windows)
        doc_indices, shard, reference = (
            np.repeat(values, windows) for values in (doc_indices, shard, reference)
        )
        if (route_by_window := shard == SHARD_BY_WINDOW).any():
            shard[route_by_window] = mix64(
                _sliding_window_reduce(hash_words(words), 1, window, _combine_hashes)[
                    positions[route_by_window]
                ]
            ) % np.uint64(n_shards)

        passage_starts = np.flatnonzero(
            np.r_[
                True,
                (np.diff(positions) != 1)
                | np.diff([doc_indices, shard, reference]).any(axis=0),
            ]
        )
        lengths = np.diff(passage_starts, append=len(positions)) + window - 1
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_indices[passage_starts])
                    for name in DOCUMENT_COLUMNS
                },
                "start": positions[passage_starts]
                - offsets[doc_indices[passage_starts]],
                "shard": shard[passage_starts],
                "reference": reference[passage_starts],
                "words": lengths,
                "text": pc.binary_join(
                    to_list_array(
                        words.take(_concat_ranges(positions[passage_starts], lengths)),
                        lengths_to_offsets(lengths),
                    ),
                    " ",
                ),
            }
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` items, at most doubling the width per step."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left) + right)
