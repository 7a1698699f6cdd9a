"""Tests for cuckoo filters and the line deduplication index, including inserts and deletes."""

import random

import pytest
from pyspark.sql import functions as F

from leadtally.llm import frames, jobs, line_dedup
from leadtally.llm.cuckoo import CuckooFilter, might_contain
from leadtally.llm.line_dedup import LineIndex, restore_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import (
    NO_BROADCAST_SETTINGS,
    TINY_PARTITION_SETTINGS,
    get_physical_plan,
    collect_plan_paths,
    measure_shuffle_bytes,
)
from tests.support.tables import assert_same_table, make_df, values

LINES = [generate_text(3, seed) for seed in range(150)]
TEXTS = [
    *("\n".join(random.Random(seed).choices(LINES, k=8)) for seed in range(60)),
    "Exactly 10\nonly nine\nÉCOLE PRIMAIRE\nrepeats alone\nrepeats alone\nexactly 10",
    " \tEXACTLY 10\r\nonly nine\nécole primaire\n\nexactly 10\u00a0",
    "exactly 10",
    "\n".join(["a line of a very long text"] * 30_000),
    "a line of a very long text\n" * 30_000,
    *EDGE_CASE_TEXTS,
]


def reference_dedup(texts_by_id):
    first_doc_ids, deduplicated = {}, []
    for doc_id, text in sorted(texts_by_id.items()):
        keyed_lines = [
            (line, lower_ascii(line).strip(" \t\n\x0b\x0c\r"))
            for line in (text or "").split("\n")
        ]
        lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        deduplicated.append((doc_id, None if text is None else "\n".join(lines)))
    return deduplicated


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, TEXTS)


@pytest.fixture(scope="module")
def index(spark, docs):
    """Build an index with few shards from two overlapping inserts, forcing the stored filters to grow."""
    return (
        LineIndex.empty(spark, shards=3)
        .insert(docs.filter("doc_id BETWEEN 20 AND 30"))
        .insert(docs)
    )


@pytest.fixture
def staged(monkeypatch):
    """Record the DataFrames that the index stages, in call order."""
    staged_dfs, original_stage = [], line_dedup.stage
    monkeypatch.setattr(
        line_dedup, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    return staged_dfs


def test_cuckoo_filter_membership_after_inserts_and_deletes(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    cuckoo = CuckooFilter([0] * 1024)
    assert all(map(cuckoo.add, hashes[:900]))
    for hash_value in hashes[600:900]:
        cuckoo.remove(hash_value)
    probes = make_df(
        spark, "slots array<smallint>, hashes array<bigint>", [(cuckoo.slots, hashes)]
    )
    matches = probes.withColumn("hash", F.explode("hashes")).filter(
        might_contain(F.col("slots"), F.col("hash"))
    )
    assert set(hashes[:600]) <= set(values(matches, "hash")) and matches.count() <= 603
    assert not all(map(cuckoo.add, hashes[900:]))


def test_duplicate_lines_are_kept_only_in_first_document(index, docs):
    result = index.deduplicate(
        with_conflicting_columns(docs, "row key dropped doc outcome line_nos")
    )
    assert values(result, "doc_id", "text") == reference_dedup(dict(enumerate(TEXTS)))
    counts = result.filter("doc_id IN (60, 61, 62, 65) AND row = 'mine'").withColumn(
        "n_dropped", F.size("dropped")
    )
    assert values(counts, "doc_id", "n_lines", "n_dropped") == [
        (60, 6, 0),
        (61, 5, 1),
        (62, 1, 1),
        (65, 1, 0),
    ]


def test_restore_lines_recovers_original_text(index, docs):
    assert values(restore_lines(index.deduplicate(docs)), "doc_id", "text") == list(
        enumerate(TEXTS)
    )


def test_delete_reassigns_lines_to_remaining_documents(spark, index, docs, tmp_path):
    index.save(str(tmp_path / "index"))
    updated_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        docs.filter("doc_id % 3 = 0")
    )
    remaining = {doc_id: text for doc_id, text in enumerate(TEXTS) if doc_id % 3}
    assert values(
        updated_index.deduplicate(docs.filter("doc_id % 3 > 0")), "doc_id", "text"
    ) == reference_dedup(remaining)
    occupied_slots = sum(
        tag != 0 for slots in values(updated_index.filters, "slots") for tag in slots
    )
    assert (
        occupied_slots
        == updated_index.counts.filter("refs > 1").count()
        < index.counts.filter("refs > 1").count()
    )


def test_duplicate_ids_count_as_one_document_and_null_ids_pass_through(spark):
    rows = [
        (1, "held twice by one"),
        (1, "held twice by one"),
        (2, "held by others"),
        (3, "held by others"),
    ]
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [*rows, (3, "something of its own"), (None, "held by others")],
    )
    actual = values(LineIndex.of(docs).deduplicate(docs), "doc_id", "text")
    assert actual == [
        *rows[:3],
        (3, ""),
        (3, "something of its own"),
        (None, "held by others"),
    ]


def test_empty_input_returns_no_rows(spark):
    result = LineIndex.of(make_documents(spark, [])).deduplicate(
        make_documents(spark, [])
    )
    assert result.collect() == restore_lines(result).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "shared_line_removals", jobs.read_table(spark, sample_dir, "documents")
    )
    assert_same_table(jobs.shared_line_removals(spark, sample_dir).toArrow(), expected)


def test_frequent_line_triggers_skew_join(spark, configure, staged, monkeypatch):
    text_expr = "if(id % 3 = 0, 'a common line', sha(string(id))) AS text"
    docs = spark.range(0, 30_000, 1, 8).selectExpr("id AS doc_id", text_expr)
    index = LineIndex.empty(spark, shards=64).insert(docs)
    configure(NO_BROADCAST_SETTINGS | TINY_PARTITION_SETTINGS)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    result = index.deduplicate(docs)
    assert (
        "Broadcast" not in get_physical_plan(result)
        and result.filter("text = ''").count() == 9_999
    )
    joins = {
        node.simpleString(99)
        for node, *_ in collect_plan_paths(staged[-1])
        if "Join" in node.nodeName()
    }
    assert ["skew=true" in join for join in joins if "Inner" in join] == [True, True]


def test_does_not_shuffle_unique_lines_or_document_text(
    spark, index, configure, staged
):
    configure(NO_BROADCAST_SETTINGS)
    docs = spark.range(100, 5100).selectExpr(
        "id AS doc_id", "if(id < 110, 'exactly 10', sha(string(id))) AS text"
    )
    assert measure_shuffle_bytes(index.deduplicate(docs)) == 0
    (path,) = (
        path for path in collect_plan_paths(staged[-1]) if path[0].nodeName() == "Range"
    )
    shuffle = next(node for node in path if node.nodeName() == "Exchange")
    assert 10 <= shuffle.metrics().apply("shuffleRecordsWritten").value() < 20


def test_incremental_updates_write_only_affected_shards_until_compaction(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_LAYERS", 3)
    texts = [f"line number {n // 2}" for n in range(1000)]
    docs = make_documents(spark, texts)
    first_doc = docs.filter("doc_id = 0")
    other_docs = docs.filter("doc_id > 0")

    index = LineIndex.empty(spark, shards=50).insert(other_docs)
    for operation in (LineIndex.insert, LineIndex.delete):
        staged.clear()
        index = operation(index, first_doc)
        n_postings, n_counts, n_filters = (df.count() for df in staged)
        assert n_postings == n_filters == 1 and n_counts < 25
    assert values(index.deduplicate(other_docs), "doc_id", "text") == reference_dedup(
        dict(list(enumerate(texts))[1:])
    )

    compacted = index.insert(first_doc)
    assert compacted.layers == 1 and "Join" not in get_physical_plan(
        compacted.counts
    ) + get_physical_plan(compacted.holdings)
    assert values(compacted.deduplicate(docs), "doc_id", "text") == reference_dedup(
        dict(enumerate(texts))
    )
