"""End-to-end tests from documents to packed sequences, using a synthetic corpus with a case for each stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from leadtally.llm.batches import BATCH_BYTES_SETTING
from leadtally.llm.jobs import read_table
from leadtally.scratch import stage
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.tables import make_arrow_table, values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(output_dir, rows, labels):
    docs = [
        (doc_id, text, "aa", None, text and len(text) or 0) for doc_id, text in rows
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = {n: generate_text(150, n) for n in range(100)}
    toxic = {n: f"{generate_text(150, n)} idiot, loser!" for n in range(100, 125)}
    low_quality = {
        200: None,
        201: "",
        202: generate_text(10, 202),
        203: generate_text(100, 203).replace(" ", "### "),
    }
    overlapping = {300: f"{generate_text(150, 300)}\n{clean[1]}", 301: f"{clean[2]} ba"}
    rows = [
        *(clean | toxic | low_quality | overlapping).items(),
        (3, clean[3]),
        (None, generate_text(150, 400)),
    ]
    data_dir = write_corpus(
        tmp_path, rows, [(n, int(n in toxic)) for n in range(60, 115)]
    )

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score kept dropped row"
    )
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result = stage(transform(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            set(values(docs, "doc_id")) - set(values(result, "doc_id")),
            result,
        )
    assert dropped_ids == {
        "toxicity": set(toxic),
        "quality_rules": set(low_quality),
        "line_dedup": set(),
        "near_dedup": {301},
    }
    assert values(docs.filter("doc_id = 300"), "text", "n_chars") == [
        (generate_text(150, 300), len(generate_text(150, 300)))
    ]
    assert values(corpus_pipeline.pack_sequences(spark, docs, data_dir), "doc_id") == [
        *clean,
        300,
        None,
    ]


def test_empty_corpus_returns_no_rows_and_leaves_session_config_unchanged(
    spark, tmp_path
):
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], [])).collect()
        == []
    )
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
