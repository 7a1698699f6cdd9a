"""Ranked lexical search over a corpus, using BM25 with integer arithmetic.

The index is partitioned by document into segments of a few megabytes, which bounds posting list size per task even
for terms that occur in every document. Queries are partitioned into blocks. Each task scores one block against one
segment using corpus-wide statistics, and the top results are merged across segments. Only counts reach the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm import batches
from leadtally.llm.top_documents import Postings, top_documents
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

SEGMENT_BYTES = 8 << 20
BLOCK_TERMS = 50_000
MAX_BROADCAST_BYTES = 16 << 20
LONG_LIST_SHARE = 0.1

INDEX_SCHEMA = (
    "segment bigint, term string, docs bigint, occurrences bigint, entries binary"
)

# The empty term never occurs in text, so each segment uses it as a sentinel key for its document ids and lengths.
DOC_LIST_TERM = ""

# Byte translation table: lowercase A-Z and replace non-alphanumeric ASCII with a space.
_NORMALISATION_TABLE = np.frombuffer(
    bytes(
        byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, scaled by 1000. The result is never negative."""
        return F.floor(1000 * F.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return, per document, the term frequency at which a term scores half its weight, scaled by 1000."""
        length_norms = [
            100 - self.b_percent + self.b_percent * length * n_docs // max(n_terms, 1)
            for length in lengths
        ]
        return self.k1_tenths * np.array(length_norms, np.int64)


def build_inverted_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a posting list per ``segment`` and ``term`` without a shuffle. The index can be persisted for reuse.

    The full ``text`` is tokenised into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Texts without terms, including null and empty ones, do not count as documents. Rows with a null ``doc_id`` are
    dropped because they cannot be identified in results. Duplicate rows count separately. No other columns are read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    return texts.mapInArrow(
        partial(_index_segments, segment_bytes=segment_bytes), INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    long_list_share: float = LONG_LIST_SHARE,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the exact top ``k`` documents for each query from an index created by :func:`build_inverted_index`.

    The output has ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``, with ties broken by ascending
    id. Repeated query terms count once. Null, empty and unmatched queries produce no rows, nor does an empty index.
    Queries are deduplicated on ``item_id`` and ``text``, and each distinct pair is ranked independently, even if its
    id is null or shared. No other query columns are read.

    A posting list is long if it covers more than ``long_list_share`` of the documents. ``block_terms`` is the target
    number of query terms per task. Neither setting affects the result.
    """
    if k < 1:
        raise InputError(f"a search returns at least one document per query, not {k}")
    distinct_queries = queries.select("item_id", "text").distinct()
    parsed_queries = stage(
        distinct_queries.select(
            "item_id", F.monotonically_increasing_id().alias("query"), _term_set("text")
        )
    )
    query_terms = _group_queries_by_term(parsed_queries, block_terms)
    posting_lists = stage(
        lookup(
            index,
            _broadcast_terms_if_small(stage(query_terms.select("term").distinct())),
            ["term"],
            "left_semi",
        )
    )

    totals = (F.zeroifnull(F.sum(name)) for name in ("docs", "occurrences"))
    n_docs, n_terms = (
        posting_lists.filter(F.col("term") == DOC_LIST_TERM).agg(*totals).first()
    )
    doc_freq = F.sum("docs")
    term_stats = summarize(
        posting_lists,
        ["term"],
        weight=scoring.weight(doc_freq, n_docs),
        long=doc_freq > long_list_share * n_docs,
    )
    weighted_terms = _broadcast_terms_if_small(
        stage(query_terms.join(term_stats, "term"))
    )

    search_block = partial(
        _search_block,
        k=k,
        damping_of=partial(scoring.damping, n_docs=n_docs, n_terms=n_terms),
    )
    groups = lookup(
        posting_lists.select("segment", "term", "entries"),
        weighted_terms,
        ["term"],
        "inner",
    ).groupBy("segment", "block")
    hits = groups.applyInArrow(
        lambda group: search_block(group), "query bigint, doc_id bigint, score bigint"
    )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    top_hits = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_hits.join(parsed_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = batches.to_flat_bytes(texts)
    return batches.split_words(
        batches.from_flat_bytes(_NORMALISATION_TABLE[data], offsets, pa.string())
    )


def _term_set(text: str) -> Column:
    split_udf = batches.chunked_udf(
        lambda texts: batches.to_list_array(*_split_terms(texts)), "array<string>"
    )
    return F.array_distinct(split_udf(text)).alias("terms")


def _group_queries_by_term(parsed_queries: DataFrame, block_terms: int) -> DataFrame:
    """Collect ``queries`` by ``block`` and ``term``, adding the document list sentinel to every block."""
    terms = F.array_append("terms", DOC_LIST_TERM)
    n_blocks = (
        parsed_queries.agg(F.sum(F.size(terms))).first()[0] or 0
    ) // block_terms + 1
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
    pairs = parsed_queries.select("query", block, F.explode(terms).alias("term"))
    return summarize(pairs, ["block", "term"], queries=F.collect_list("query"))


def _broadcast_terms_if_small(staged_terms: DataFrame) -> DataFrame:
    """Broadcast a small table, otherwise leave it to a shuffle join. The limit is in bytes as term length is unbounded."""
    size_bytes = (
        staged_terms.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(staged_terms) if size_bytes <= MAX_BROADCAST_BYTES else staged_terms
    )


def _index_segments(
    rows: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build each segment's posting lists of (document index, term frequency) pairs. Indices follow document id order."""
    segments = (
        batch[chunk]
        for batch in rows
        for chunk in batches.iter_chunk_slices(batch["text"], segment_bytes)
    )
    for segment, docs in enumerate(
        segments, start=TaskContext.get().partitionId() << 32
    ):
        terms, offsets = _split_terms(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        lengths = np.diff(offsets)
        id_order = np.argsort(doc_ids, kind="stable")
        encoded = pc.dictionary_encode(terms)
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            term_ids << 32 | np.repeat(id_order.argsort(), lengths), return_counts=True
        )

        doc_freqs = np.bincount(pairs >> 32)
        entries = np.column_stack([pairs.astype("<u4"), counts.astype("<u4")])
        packed = batches.from_flat_bytes(
            entries.ravel(), 8 * batches.lengths_to_offsets(doc_freqs), pa.binary()
        )
        yield _build_index_batch(
            segment, encoded.dictionary, doc_freqs, np.bincount(term_ids), packed
        )

        doc_list = np.column_stack([doc_ids, lengths])[id_order].astype("<i8").tobytes()
        yield _build_index_batch(
            segment,
            [DOC_LIST_TERM],
            [np.count_nonzero(lengths)],
            [len(terms)],
            [doc_list],
        )


def _build_index_batch(
    segment: int, *columns: list | np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = ["segment", "term", "docs", "occurrences", "entries"]
    return pa.record_batch([np.full(len(columns[0]), segment), *columns], names)


def _search_block(
    lists: pa.Table, k: int, damping_of: Callable[[list[int]], np.ndarray]
) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query in one block."""
    is_doc_list = pc.equal(lists["term"], DOC_LIST_TERM)
    doc_ids, lengths = (
        np.frombuffer(lists["entries"].filter(is_doc_list)[0].as_py(), "<i8")
        .reshape(-1, 2)
        .T
    )

    lists = lists.filter(pc.invert(is_doc_list))
    packed, byte_offsets = batches.to_flat_bytes(lists["entries"].combine_chunks())
    doc_indices, counts = np.ascontiguousarray(
        packed.view("<u4").reshape(-1, 2).T, np.int64
    )
    offsets = byte_offsets // 8
    weights = np.repeat(lists["weight"].to_numpy(), np.diff(offsets))
    scores = weights * (
        10**9 * counts // (1000 * counts + damping_of(lengths.tolist())[doc_indices])
    )

    postings_by_query: dict[int, tuple[list[Postings], list[Postings]]] = defaultdict(
        lambda: ([], [])
    )
    for i, term in enumerate(lists.select(["queries", "long"]).to_pylist()):
        term_slice = slice(offsets[i], offsets[i + 1])
        postings = Postings.of(doc_indices[term_slice], scores[term_slice])
        for query in term["queries"]:
            postings_by_query[query][term["long"]].append(postings)

    hits = [
        (query, doc_ids[doc_index], score)
        for query, (short_lists, long_lists) in postings_by_query.items()
        for doc_index, score in top_documents(short_lists, long_lists, len(doc_ids), k)
    ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 3).T), ["query", "doc_id", "score"]
    )
