"""Exact substring deduplication: remove long passages already seen in the same or an earlier document.

Candidate passages are partitioned into reference shards, and a word-level suffix automaton is built for each shard.
Passages are streamed through the automata to compute matching statistics. Matches that reach the length threshold and
occur at an earlier position in the reference are merged into maximal spans and removed.

The most heavily queried automata are broadcast, up to a word budget, so their passages are matched without a shuffle.
The full reference may not fit in executor memory, so the remaining shards are replicated only to the passage blocks
that need them.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.batches import (
    iter_chunk_slices,
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    arrow_batch_limit,
)
from leadtally.llm.frames import broadcast_keys_if_small
from leadtally.llm.reference_shards import (
    DOCUMENT_COLUMNS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    shard_passages,
)
from leadtally.llm.suffix_automaton import SuffixAutomaton
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import Stage, passing_stages, stage

MIN_WORDS = 20
MAX_BROADCAST_SHARDS = 256
MAX_DOC_ID = 2**63 - 1
SPAN_SCHEMA = f"{POSITION_SCHEMA}, stop bigint"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class ShardingConfig:
    """Sizes in words: of a shard's reference, of a block streamed by one task, and of all broadcast shards together.

    They bound memory, at some 300 bytes per word for the one automaton in use, and change no result.
    """

    shard_words: int = 100_000
    block_words: int = 200_000
    broadcast_words: int = 1_000_000


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove from each full ``text`` all words covered by a ``min_words``-word window that also starts earlier.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means a smaller ``doc_id`` or a smaller offset
    in the same text, evaluated on the original input. All rows and columns are preserved. ``removed_spans`` overwrites
    any column of that name and lists the maximal spans as word offsets, from ``start`` (inclusive) to ``stop``
    (exclusive). A span's trailing whitespace is removed with it; all other whitespace is preserved.

    Null, empty and short texts are unchanged and have no spans. Empty input produces empty output. Null ids sort last.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result.
    """
    if min_words < 1:
        raise InputError(f"a repeated span has at least one word, not {min_words}")
    doc_key = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID)),
        F.xxhash64("doc_id", "text"),
    ]
    keyed_docs = docs.select(*doc_key, F.struct("*")).toDF(*DOCUMENT_COLUMNS, "row")

    with passing_stages(docs.sparkSession) as temp_stage, arrow_batch_limit(
        docs.sparkSession
    ):
        passages = shard_passages(
            keyed_docs.select(*DOCUMENT_COLUMNS, "row.text"),
            min_words,
            sharding.shard_words,
            temp_stage,
        )
        spans = stage(
            _merge_spans(
                _find_repeated_spans(passages, min_words, sharding, temp_stage)
            )
        )

    removed_spans = F.coalesce("spans", F.array())
    cleaned = (
        F.col("row")
        .withField("text", _remove_spans("row.text", removed_spans))
        .withField("removed_spans", removed_spans)
    )
    return (
        lookup(keyed_docs, spans, DOCUMENT_COLUMNS)
        .select(cleaned.alias("row"))
        .select("row.*")
    )


class _Shard(NamedTuple):
    """A shard's reference automaton, with each passage's corpus position and offset in the automaton's sequence."""

    automaton: SuffixAutomaton
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, reference: pa.Table) -> "_Shard":
        """Build a shard in corpus order, so a string's first occurrence in the automaton is its earliest."""
        sorted_reference = reference.sort_by(
            [(name, "ascending") for name in POSITION_COLUMNS]
        )
        return cls(
            SuffixAutomaton.of(_passages_to_symbols(sorted_reference, separator=b" ")),
            *_passage_positions_and_offsets(sorted_reference),
        )

    @classmethod
    def load(cls, payload: bytes) -> "_Shard":
        """Deserialise a shard produced by :meth:`pack`."""
        tables, positions, offsets = pickle.loads(payload)
        return cls(SuffixAutomaton(*tables), positions, offsets)

    def pack(self) -> bytes:
        """Serialise the shard as plain containers so that workers can unpickle it without this package."""
        return pickle.dumps((tuple(self.automaton), self.places, self.offsets))

    def repeats(self, passages: pa.Table, window: int) -> pa.Table:
        """Return the passage spans in which every window occurs at an earlier position in the reference."""
        statistics = self.automaton.matching_statistics(
            _passages_to_symbols(passages, separator=b"\n"), window
        )
        lengths, ends = np.array(statistics, np.int64)
        match_ends = np.flatnonzero(lengths == window)
        match_positions = _to_document_positions(
            *_passage_positions_and_offsets(passages), match_ends - window + 1
        )
        first_positions = _to_document_positions(
            self.places, self.offsets, ends[match_ends] - window + 1
        )
        first_diff_field = (match_positions != first_positions).argmax(axis=0)
        match_indices = np.arange(len(match_ends))
        doc, content, start = match_positions[
            :,
            first_positions[first_diff_field, match_indices]
            < match_positions[first_diff_field, match_indices],
        ]

        is_consecutive = (
            (np.diff(start, prepend=-2) == 1)
            & (doc == np.roll(doc, 1))
            & (content == np.roll(content, 1))
        )
        run_starts = np.flatnonzero(~is_consecutive)
        stop = start[run_starts] + np.diff(run_starts, append=len(start)) + window - 1
        return pa.table(
            [doc[run_starts], content[run_starts], start[run_starts], stop],
            [*POSITION_COLUMNS, "stop"],
        )


def _passages_to_symbols(passages: pa.Table, separator: bytes) -> list[bytes]:
    """Flatten passages into words, terminating each passage with a separator that cannot match any word."""
    return [
        word
        for text in passages["text"].cast(pa.binary()).to_pylist()
        for word in (*text.split(), separator)
    ]


def _passage_positions_and_offsets(passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(
        [passages[name].to_numpy() for name in POSITION_COLUMNS]
    ), lengths_to_offsets(passages["words"].to_numpy() + 1)


def _to_document_positions(
    passage_positions: np.ndarray, offsets: np.ndarray, symbol_indices: np.ndarray
) -> np.ndarray:
    passage_indices = np.searchsorted(offsets, symbol_indices, side="right") - 1
    doc_positions = passage_positions[:, passage_indices]
    doc_positions[-1] += symbol_indices - offsets[passage_indices]
    return doc_positions


def _find_repeated_spans(
    passages: DataFrame, window: int, sharding: ShardingConfig, temp_stage: Stage
) -> DataFrame:
    """Find repeated spans by matching each passage against its shard's automaton."""
    first_occurrences = summarize(
        passages.filter("reference"),
        ["shard", "words", "text"],
        place=F.min(F.struct(*POSITION_COLUMNS)),
    )
    reference = temp_stage(
        first_occurrences.select("shard", "words", "text", "place.*")
    )
    reference_sizes, query_sizes = (
        summarize(df, ["shard"], words=F.sum("words")) for df in (reference, passages)
    )
    shard_sizes = temp_stage(
        reference_sizes.toDF("shard", "held").join(
            query_sizes.toDF("shard", "asked"), "shard"
        )
    )

    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(shard_sizes, sharding.broadcast_words)
    )
    broadcast_matches = _match_broadcast_shards(
        passages.filter(is_broadcast), reference.filter(is_broadcast), window
    )
    block_counts = shard_sizes.filter(~is_broadcast).select(
        "shard", F.ceil(F.col("asked") / sharding.block_words).alias("blocks")
    )
    return broadcast_matches.union(
        _match_in_blocks(
            passages, reference, broadcast_keys_if_small(block_counts), window
        )
    )


def _select_broadcast_shards(shard_sizes: DataFrame, max_words: int) -> list[int]:
    """Greedily select shards with the highest query-to-reference size ratio, up to ``max_words`` reference words."""
    selected, remaining_words = [], max_words
    for shard, reference_words, _ in shard_sizes.orderBy(
        F.col("held") / F.col("asked"), "shard"
    ).take(MAX_BROADCAST_SHARDS):
        if reference_words <= remaining_words:
            selected.append(shard)
            remaining_words -= reference_words
    return selected


def _match_broadcast_shards(
    passages: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": shard["shard"][:1], "packed": [_Shard.of(shard).pack()]}
        )

    packed_shards = (
        reference.groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, packed binary")
        .collect()
    )
    automata = passages.sparkSession.sparkContext.broadcast(dict(packed_shards))
    match_partition = partial(_match_by_shard, automata=automata, window=window)
    return passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, SPAN_SCHEMA
    )


def _match_by_shard(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    """Match passages against the broadcast automata. Input is sorted by shard, so only one is loaded at a time."""
    load_shard = lru_cache(1)(lambda shard: _Shard.load(automata.value[shard]))
    for batch in batches:
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard, (start, end) in zip(
            shards, pairwise([*starts, len(batch)]), strict=True
        ):
            yield from load_shard(shard).repeats(
                pa.table(batch[start:end]), window
            ).to_batches()


def _match_in_blocks(
    passages: DataFrame, reference: DataFrame, block_counts: DataFrame, window: int
) -> DataFrame:
    """Hash-partition each shard's passages into blocks and match each block against a replica of the reference."""

    def match_block(block: pa.Table) -> pa.Table:
        return _Shard.of(block.filter(block["reference"])).repeats(
            block.filter(pc.invert(block["reference"])), window
        )

    combined = passages.withColumn("reference", F.lit(False)).unionByName(
        reference.withColumn("reference", F.lit(True))
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64(*POSITION_COLUMNS), "blocks"))
    block_id = F.explode(F.when(F.col("reference"), all_blocks).otherwise(hashed_block))
    routed = lookup(combined, block_counts, ["shard"], "inner").withColumn(
        "block", block_id
    )
    return routed.groupBy("shard", "block").applyInArrow(match_block, SPAN_SCHEMA)


def _merge_spans(repeated_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Spans come from different windows, so they are never nested."""
    spans_by_doc = summarize(
        repeated_spans,
        DOCUMENT_COLUMNS,
        parts=F.sort_array(F.collect_set(F.struct("start", "stop"))),
    )
    parts = F.col("parts")
    first_parts = F.filter(
        parts,
        lambda part, i: ~(F.get(parts, i - 1)["stop"] >= part["start"]).eqNullSafe(
            True
        ),
    )
    last_parts = F.filter(
        parts,
        lambda part, i: ~(F.get(parts, i + 1)["start"] <= part["stop"]).eqNullSafe(
            True
        ),
    )
    spans = F.zip_with(
        first_parts,
        last_parts,
        lambda first, last: first.withField("stop", last["stop"]),
    )
    return spans_by_doc.select(*DOCUMENT_COLUMNS, spans.alias("spans"))


def _remove_spans(text: Column | str, spans: Column) -> Column:
    def remove_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_batch(texts[chunk], spans[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return F.arrow_udf(remove_in_chunks, "string")(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = to_flat_bytes(texts)
    after_space = np.r_[True, _IS_SPACE[data]]
    in_word = ~after_space[1:]
    after_space[offsets] = True
    word_starts = np.r_[np.flatnonzero(in_word & after_space[:-1]), len(data)]

    doc_indices = pc.list_parent_indices(spans).to_numpy()
    first_word = np.searchsorted(word_starts, offsets[doc_indices])
    starts, stops = (
        word_starts[first_word + word_indices.to_numpy()]
        for word_indices in spans.flatten().flatten()
    )
    stops = np.minimum(stops, offsets[doc_indices + 1])

    keep_mask = np.ones(len(data), bool)
    for start, stop in zip(starts, stops, strict=True):
        keep_mask[start:stop] = False
    removed_bytes = np.bincount(doc_indices, stops - starts, len(texts)).astype(
        np.int64
    )
    return pc.if_else(
        texts.is_valid(),
        from_flat_bytes(
            data[keep_mask], offsets - lengths_to_offsets(removed_bytes), pa.string()
        ),
        None,
    )
