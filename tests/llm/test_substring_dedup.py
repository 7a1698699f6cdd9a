"""Tests for substring deduplication against a brute-force sliding-window search. All texts are synthetic."""

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.jobs import read_table, repeated_span_removals
from leadtally.llm.reference_shards import shard_passages
from leadtally.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from leadtally.llm.suffix_automaton import SuffixAutomaton
from leadtally.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import assert_same_table, make_df, values


def reference_substring_dedup(texts, window):
    """Return the retained words and maximal removed spans for each text."""
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((retained_words, [(run[0], run[-1] + 1) for run in runs]))
    return results


def mutate_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def make_overlapping_texts():
    """Build exact and near duplicates, a passage in varying contexts, internal repeats, and two-word-vocabulary texts."""
    original = generate_text(120, 1)
    passage = generate_text(40, 2)
    long_text = generate_text(30_000, 3)
    rng = random.Random(4)
    texts = [original] * 20 + [mutate_text(original, seed) for seed in range(80)]
    texts += [
        f"{generate_text(15, seed)}\n{passage}\t{generate_text(15, seed + 500)}"
        for seed in range(100, 200)
    ]
    texts += [" ".join(rng.choices("ab", weights=(9, 1), k=60)) for _ in range(30)]
    texts += [
        long_text,
        f"{generate_text(5, 5)} {long_text[9000:150_000]}",
        "la " * 500,
        "do re mi " * 40,
        f"{generate_text(25, 6)} x " * 2,
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *texts]


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=30), st.text("abcd", max_size=30), st.integers(1, 6))
def test_matching_statistics_match_brute_force_suffix_search(reference, query, limit):
    lengths, ends = SuffixAutomaton.of(reference).matching_statistics(query, limit)
    for stop in range(1, len(query) + 1):
        suffixes = (
            query[start:stop] for start in range(max(stop - limit, 0), stop + 1)
        )
        match = next(suffix for suffix in suffixes if suffix in reference)
        assert (lengths[stop - 1], ends[stop - 1]) == (
            len(match),
            reference.find(match) + len(match) - 1,
        )


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(600, 500, 3000)),
        (7, ShardingConfig(4000, 3000, 0)),
        (1, ShardingConfig(4000, 9000, 4000)),
    ],
    ids=["all broadcast", "crowded", "none broadcast", "single words"],
)
def test_spans_and_texts_match_brute_force(spark, window, sharding):
    texts = make_overlapping_texts()
    cleaned = remove_repeated_spans(
        make_documents(spark, texts).repartition(3), window, sharding
    )
    actual = [
        (words_of(row.text), list(map(tuple, row.removed_spans)))
        for row in cleaned.orderBy("doc_id").collect()
    ]
    assert actual == reference_substring_dedup(texts, window)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "p q r  own"),
        (5, "  keep\tthis\n\np q\nr s\n\nand this\n"),
        (-3, "p q r s"),
        (-3, "p q r s"),
        (9, "é ü\tp q r "),
        (6, None),
        (7, ""),
        (8, "x y z one"),
        (8, "x y z two"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "doc content row spans shard start _key_0",
    )
    cleaned = remove_repeated_spans(
        docs.withColumn("removed_spans", F.lit("replaced")), 3
    )

    assert cleaned.columns == [*docs.columns, "removed_spans"]
    assert set(values(cleaned, *docs.columns[2:])) == {("mine",) * 7}
    assert values(cleaned.filter("NOT doc_id <=> 8"), "doc_id", "text") == [
        (-3, "p q r s"),
        (-3, "p q r s"),
        (5, "  keep\tthis\n\nand this\n"),
        (6, None),
        (7, ""),
        (9, "é ü\t"),
        (None, "own"),
    ]
    assert values(cleaned.filter("doc_id = 8"), "text") in (
        ["one", "x y z two"],
        ["two", "x y z one"],
    )


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []
    with pytest.raises(InputError):
        remove_repeated_spans(make_documents(spark, ["a"]), 0)


def test_sharding_keeps_duplicates_whole_and_skips_unique_text(spark):
    staged = []
    texts = [generate_text(1000, 1), generate_text(1000, 2), generate_text(1000, 1)]
    docs = make_documents(spark, texts).selectExpr(
        "doc_id AS doc", "xxhash64(doc_id) AS content", "text"
    )
    passages = shard_passages(
        docs, 20, 100_000, lambda df: staged.append(stage(df)) or staged[-1]
    )
    assert values(passages, "doc", "start", "reference", "text") == [
        (0, 0, True, texts[0]),
        (2, 0, False, texts[0]),
    ]
    assert staged[0].count() < 2000 / 6


def test_frequent_passage_does_not_skew_shards(spark):
    passage = generate_text(60, 1)
    original = generate_text(100, 2)
    texts = [
        f"{generate_text(20, n)} {passage} {generate_text(20, n + 9000)}"
        for n in range(10, 2010)
    ]
    texts += [mutate_text(original, seed) for seed in range(2000)]
    docs = make_documents(spark, texts).selectExpr(
        "doc_id AS doc", "xxhash64(doc_id) AS content", "text"
    )
    reference = (
        shard_passages(docs, 20, 4000, stage)
        .filter("reference")
        .dropDuplicates(["shard", "text"])
    )
    shard_sizes = values(
        reference.groupBy("shard").agg(F.sum("words").alias("words")), "words"
    )
    assert sum(shard_sizes) > 100 * 4000
    assert max(shard_sizes) < 4 * 4000


def test_broadcasts_only_automata_within_size_limit(spark, monkeypatch):
    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast_values.append(value)
        or original_broadcast(self, value),
    )
    docs = make_documents(spark, [generate_text(200, seed % 40) for seed in range(80)])
    for max_words in (1500, 10**6):
        assert (
            remove_repeated_spans(docs, sharding=ShardingConfig(2000, 2000, max_words))
            .filter("text = ''")
            .count()
            == 40
        )
    limited_size, full_size = (
        sum(map(len, automata.values())) for automata in broadcast_values
    )
    assert 0 < limited_size < full_size / 4


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "repeated_span_removals", read_table(spark, sample_dir, "documents")
    )
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_table(repeated_span_removals(spark, sample_dir).toArrow(), expected)
