"""Tests for Merkle fingerprints against a pure Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from leadtally.llm.fingerprints import (
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, values

PARAGRAPHS = [generate_text(12, seed) for seed in range(60)]


def plain_root(text):
    def hash_node(tag, content):
        return sha256(f"{tag}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", leaves) for leaves in sections if leaves),
    )


def make_versions(spark, pairs):
    df = make_df(
        spark,
        "doc_id bigint, old string, new string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    trees = {"before": build_merkle_tree("old"), "after": build_merkle_tree("new")}
    return with_conflicting_columns(df, "start change pair").withColumns(trees)


def test_root_hashes_match_if_and_only_if_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "ab",
        "\n".join(map(str, range(50_000))),
    ]
    trees = make_documents(spark, texts).withColumn(
        "root", build_merkle_tree("text")["root"]
    )
    roots = [root for _, root in values(trees, "doc_id", "root")]
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert "Python" not in get_physical_plan(trees)


def test_similarity_weights_shared_paragraphs_by_length(spark):
    pairs = [
        ("abc\nd", "abc\nd"),
        (None, ""),
        ("abc", "xyz"),
        ("abcde\nf", "abcde\ng"),
        ("a\nb", "b\na\na"),
    ]
    scores_df = make_versions(spark, pairs).withColumn(
        "likeness", tree_similarity(F.col("before"), F.col("after"))
    )
    assert [
        score for _, score in values(scores_df, "doc_id", "likeness")
    ] == pytest.approx([1, 1, 0, 0.6, 1])


def test_diff_locates_added_and_removed_paragraphs(spark):
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(
        [*PARAGRAPHS[:10], "né 🙂", *PARAGRAPHS[10:40], "rewritten", *PARAGRAPHS[41:]]
    )
    edits = diff_paragraphs(
        make_versions(
            spark,
            [(old, new), (old, old), (None, ""), ("x\ny", "x\ny\ny"), (None, "z")],
        )
    )
    assert values(edits, "doc_id", "change", "start", "length") == [
        (0, "added", new.index("né 🙂"), 4),
        (0, "added", new.index("rewritten"), 9),
        (0, "removed", old.index(PARAGRAPHS[40]), len(PARAGRAPHS[40])),
        (3, "added", 4, 1),
        (4, "added", 0, 1),
        (4, "removed", 0, 0),
    ]


def test_diff_preserves_duplicate_rows_and_handles_null_trees(spark):
    versions = make_versions(spark, [("a", "b")]).withColumn(
        "before", F.when(F.lit(False), F.col("before"))
    )
    assert (
        values(diff_paragraphs(versions.union(versions)), "change", "start", "length")
        == [("added", 0, 1)] * 2
    )


def test_diff_of_empty_input_is_empty(spark):
    assert diff_paragraphs(make_versions(spark, [])).collect() == []
