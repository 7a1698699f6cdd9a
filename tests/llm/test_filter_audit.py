"""Tests for the filter audit against a brute-force run of every filter order. All texts are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.filter_audit import audit_filters
from leadtally.llm.jobs import filter_interactions, read_table
from leadtally.llm.text_filters import (
    filter_failure_conditions,
    compute_document_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_table, make_df, values


def reference_audit(group, rows, names):
    """Audit every filter order. ``rows`` are pairs of (set of failed filters, whether removal counts as a loss)."""
    steps, totals = [], Counter()
    for order in permutations(names):
        remaining = rows
        for step, name in enumerate(order, start=1):
            removed = [is_loss for failed, is_loss in remaining if name in failed]
            remaining = [row for row in remaining if name not in row[0]]
            redundant = sum(name in failed for failed, _ in rows) - len(removed)
            unique = sum(failed == {name} for failed, _ in rows)
            steps.append(
                (
                    group,
                    ",".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    sum(removed),
                    name,
                )
            )
            totals[name] += len(removed)
    return [(*metrics, totals[name], name) for *metrics, name in steps]


def numbered_words(n_distinct, n_words):
    return " ".join(f"w{i % n_distinct}" for i in range(n_words))


@pytest.mark.parametrize("n_filters", [1, 3, 5])
def test_audit_matches_brute_force_reference(spark, n_filters):
    names = ["fails", "counts", "marks", "kept", "step"][:n_filters]
    rng = random.Random(n_filters)
    rows = [
        (
            rng.choice(["en", "", None]),
            *rng.choices([True, False, None], k=n_filters + 1),
        )
        for _ in range(300)
    ]
    rows.append(("clean", *[False] * (n_filters + 1)))
    df = make_df(
        spark,
        ", ".join(["lang string", *(f"{name} boolean" for name in ["part", *names])]),
        rows,
    )

    rows_by_lang = {"": [], "clean": [], "en": []}
    for lang, is_loss, *flags in rows:
        rows_by_lang[lang or ""].append(
            (
                {name for name, failed in zip(names, flags, strict=True) if failed},
                bool(is_loss),
            )
        )
    audit = audit_filters(
        df, {name: F.col(name) for name in names}, "lang", {"lost": F.col("part")}
    )
    assert values(audit, *audit.columns) == sorted(
        row for group in rows_by_lang.items() for row in reference_audit(*group, names)
    )


def test_audit_handles_empty_input_and_null_group_and_rejects_invalid_arguments(spark):
    failure_conditions = {"any": F.col("id") > 0}
    assert (
        audit_filters(spark.range(0), failure_conditions, F.lit("all")).collect() == []
    )
    assert values(
        audit_filters(spark.range(3), failure_conditions, F.lit(None)),
        "part",
        "kept",
        "removed",
    ) == [("", 1, 2)]
    for filters, losses in (({}, {}), (failure_conditions, {"kept": F.lit(True)})):
        with pytest.raises(InputError):
            audit_filters(spark.range(1), filters, "id", losses)


def test_filter_threshold_boundaries(spark):
    cases = {
        numbered_words(200, 200): "",
        numbered_words(199, 199): "A",
        numbered_words(100, 200): "",
        numbered_words(100, 201): "B",
        "ABC" + "é" * 97: "A",
        "ABC" + "É" * 96: "AC",
        "a A a": "AC",
        "a a a <>": "A",
        "a a a a a a": "AB",
        **{f"price {symbol}": "AD" for symbol in "#$%&*|"},
        numbered_words(150_000, 300_000): "",
    }
    failed_filters = F.concat_ws(
        "",
        *(
            F.when(condition, name)
            for name, condition in filter_failure_conditions().items()
        ),
    )
    metrics_df = compute_document_metrics(
        make_documents(spark, list(cases))
    ).withColumn("failed", failed_filters)
    assert values(metrics_df, "doc_id", "failed") == list(enumerate(cases.values()))


def test_duplicate_flag_requires_same_text_with_lower_doc_id(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, "x"),
        (5, "x "),
        (6, "y"),
        (None, "y"),
        (None, "x"),
    ]
    metrics_df = compute_document_metrics(
        with_conflicting_columns(
            make_df(spark, "doc_id bigint, text string", rows), "row counts digest"
        )
    )
    assert values(metrics_df.filter("measures.copied"), "doc_id") == [2, 4]
    assert metrics_df.filter("NOT measures.copied").count() == 7


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(150 + 20 * (n % 7), n % 21) for n in range(40)),
        ],
        [],
    ],
    ids=len,
)
def test_edge_case_documents_match_reference_sql(spark, tmp_path, texts):
    lang = F.get(F.lit(["en", "", "de"]), (F.col("doc_id") % 4).cast("int"))
    docs = with_conflicting_columns(
        make_documents(spark, texts).withColumn("lang", lang), "measures good toxic"
    )
    label_rows = [
        (0, 1, 1),
        (1, None, 1),
        (2, 1, None),
        (2, 1, 0),
        (16, 1, 0),
        (99, 1, 1),
        (None, 1, 1),
    ]
    labels = make_df(spark, "doc_id bigint, quality int, toxic int", label_rows)
    actual = filter_interactions(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    ).toArrow()
    assert actual.num_rows == (3 * 600 if texts else 0)
    assert_same_table(
        actual, run_reference_sql("filter_interactions", docs, labels=labels)
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    expected = run_reference_sql("filter_interactions", docs, labels=labels)
    assert_same_table(filter_interactions(spark, sample_dir).toArrow(), expected)
