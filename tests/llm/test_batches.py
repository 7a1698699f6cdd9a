"""Tests that the Arrow batch size limit is applied and does not affect results."""

import pyarrow as pa
from pyspark.sql import functions as F

from leadtally.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    set_arrow_batch_limit,
)
from leadtally.llm.jobs import PACKING_TOKENIZER, get_tokenizer_path
from leadtally.llm.language_model import fit_kneser_ney
from leadtally.llm.near_duplicates import near_duplicate_groups
from leadtally.llm.packing import pack, tokenize_and_split
from tests.llm.corpora import make_documents, generate_text
from tests.support.tables import values


def test_long_texts_are_batched_within_byte_limit(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    spark.conf.unset(BATCH_BYTES_SETTING)
    set_arrow_batch_limit(spark)
    docs = spark.range(0, 300, 1, 1).select(
        F.repeat(F.col("id").cast("string"), 30_000).alias("text")
    )
    assert docs.select(F.max(batch_bytes("text"))).first()[0] < 1.1 * BATCH_BYTES


def test_existing_batch_limit_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_SETTING: "1000"})
    set_arrow_batch_limit(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"


def test_language_model_leaves_batch_limit_unset(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    docs = make_documents(spark, [generate_text(30, 1)]).withColumn(
        "model_id", F.lit(1).cast("bigint")
    )
    assert fit_kneser_ney(docs, order=2).score(docs).count() == 1
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_packing_is_independent_of_batch_size(spark, configure):
    docs = make_documents(
        spark, [generate_text(20 + 9 * seed, seed) for seed in range(60)]
    )

    def collect_packed_rows():
        packed = pack(tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER)))
        return values(packed, "doc_id", "piece", "length", "offset", "ids")

    expected = collect_packed_rows()
    configure({BATCH_BYTES_SETTING: "500"})
    assert collect_packed_rows() == expected


def test_near_duplicates_are_grouped_across_batches(spark, configure):
    configure({BATCH_BYTES_SETTING: "500"})
    texts = [f"{generate_text(200, n % 2)} end{n}" for n in range(20)]
    groups = near_duplicate_groups(make_documents(spark, texts))
    assert values(groups, "doc_id", "component_id") == [(n, n % 2) for n in range(20)]


def test_fit_releases_memory_after_freeing_collected_entries(spark, monkeypatch):
    bytes_at_release = []
    baseline_bytes = pa.total_allocated_bytes()
    monkeypatch.setattr(
        "leadtally.llm.batches._release_memory",
        lambda: bytes_at_release.append(pa.total_allocated_bytes()),
    )
    fit_kneser_ney(
        spark.range(1).select(
            F.col("id").alias("model_id"), F.lit(generate_text(200, 1)).alias("text")
        ),
        order=2,
    )
    assert bytes_at_release and bytes_at_release[-1] <= baseline_bytes
