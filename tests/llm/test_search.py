"""Tests for BM25 search against brute-force scoring of every query-document pair. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtally.errors import InputError
from leadtally.llm import top_documents as traversal
from leadtally.llm.jobs import benchmark_search_hits, read_table
from leadtally.llm.search import Bm25, build_inverted_index, search
from leadtally.llm.top_documents import Postings, top_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_table, make_df, values

LISTS = st.lists(st.dictionaries(st.integers(0, 24), st.integers(0, 5)), max_size=4)


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
    )


def reference_search(docs, query, k, k1=8, b=90):
    docs = [
        (doc_id, terms)
        for doc_id, text in docs
        if doc_id is not None and (terms := count_terms(text))
    ]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf_weights = {
        term: math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        for term in count_terms(query)
    }
    scored = []
    for doc_id, terms in docs:
        length_norm = 100 - b + b * terms.total() * len(docs) // total_terms
        score = sum(
            idf * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term, idf in idf_weights.items()
        )
        scored.append((-score, doc_id))
    return [
        (rank, doc_id, -score)
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], start=1)
        if score
    ]


def as_postings(scores):
    return Postings.of(
        np.array(sorted(scores), np.int64),
        np.array([scores[doc] for doc in sorted(scores)], np.int64),
    )


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


@settings(deadline=None, max_examples=500)
@given(LISTS, LISTS, st.integers(1, 6))
def test_hybrid_traversal_matches_exhaustive_scoring(short_lists, long_lists, k):
    total_scores = sum(map(Counter, short_lists + long_lists), Counter())
    expected = sorted(total_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert (
        top_documents(
            list(map(as_postings, short_lists)),
            list(map(as_postings, long_lists)),
            25,
            k,
        )
        == expected
    )


def test_long_posting_lists_are_not_fully_scanned(monkeypatch):
    call_counts = Counter()
    for name in ("seek", "step"):
        method = getattr(traversal._PostingCursor, name)
        monkeypatch.setattr(
            traversal._PostingCursor,
            name,
            lambda *args, method=method: call_counts.update([method]) or method(*args),
        )
    rare = as_postings({doc: 100 + doc for doc in range(0, 10_000, 500)})
    common = as_postings({doc: 1 + doc % 3 for doc in range(10_000)})
    assert top_documents([rare], [common, common], 10_000, 2) == [
        (9500, 9606),
        (9000, 9102),
    ]
    assert call_counts.total() < 50


@pytest.mark.parametrize(
    ("segment_bytes", "options"),
    [
        (10**7, {}),
        (2000, {"long_list_share": 0.0, "block_terms": 20}),
        (5000, {"long_list_share": 1.0, "k": 3, "scoring": Bm25(12, 75)}),
    ],
    ids=["one segment", "all lists long", "all lists short"],
)
def test_hits_match_brute_force(spark, segment_bytes, options):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(5 + n % 60, n) for n in range(150)),
        *["ba ke, BA li"] * 30,
        generate_text(100_000, 999),
    ]
    docs = [(-7 * i % 211, text) for i, text in enumerate(texts)] + [
        (None, "ba"),
        (500, "twin"),
        (500, "twin"),
    ]
    queries = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "nowhere",
                "Ba ba KE",
                "twin",
                *(generate_text(8, 700 + n) for n in range(12)),
            ]
        )
    )
    queries += [(None, "mo nu"), (20, "a second text"), queries[-1]]

    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", docs), "term segment"
    )
    index = build_inverted_index(docs_df, segment_bytes)
    hits = search(
        index,
        with_conflicting_columns(
            items(spark, queries), "query rank score doc_id terms"
        ),
        **options,
    )
    scoring = options.get("scoring", Bm25())
    k = options.get("k", 10)
    expected = [
        (item_id, *hit)
        for item_id, text in set(queries)
        for hit in reference_search(docs, text, k, scoring.k1_tenths, scoring.b_percent)
    ]
    assert Counter(map(tuple, hits.collect())) == Counter(expected)


def test_searches_stored_index_without_broadcast(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("leadtally.llm.search.MAX_BROADCAST_BYTES", 0)
    texts = [generate_text(30, seed) for seed in range(50)]
    index = build_inverted_index(make_documents(spark, texts), 1000)
    assert "Exchange" not in get_physical_plan(index)
    index.repartition(5).write.parquet(str(tmp_path / "index"))

    hits = search(
        spark.read.parquet(str(tmp_path / "index")), items(spark, [(1, texts[17])])
    )
    assert values(hits, "rank", "doc_id", "score") == reference_search(
        enumerate(texts), texts[17], 10
    )
    assert "Broadcast" not in get_physical_plan(hits)


@pytest.mark.parametrize(
    ("texts", "asked"), [([], [(1, "a")]), ([None, "?!"], [(1, "a")]), (["a"], [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, asked):
    assert (
        search(
            build_inverted_index(make_documents(spark, texts)), items(spark, asked)
        ).collect()
        == []
    )


def test_rejects_k_below_one(spark):
    with pytest.raises(InputError):
        search(
            build_inverted_index(make_documents(spark, ["a"])), items(spark, []), k=0
        )


def test_job_matches_reference_sql(spark, sample_dir):
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = run_reference_sql("benchmark_search_hits", docs, benchmark=benchmark)
    assert expected.num_rows
    assert_same_table(benchmark_search_hits(spark, sample_dir).toArrow(), expected)
