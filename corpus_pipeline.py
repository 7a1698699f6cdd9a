"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Between stages, the
documents are checkpointed as Parquet in the shared ``spark.checkpoint.dir`` directory, so losing an executor only
recomputes the current stage. Empty input gives empty output, and every stage except the last preserves extra columns.

Texts are sent to Python workers in small Arrow batches. :func:`run_pipeline` restores the session config on exit.
Callers that run the stages directly also trigger the writes, so the first stage sets the batch limit on the session.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.llm.batches import set_arrow_batch_limit, arrow_batch_limit
from leadtally.llm.jobs import (
    PACKING_TOKENIZER,
    train_toxicity_model,
    read_table,
    get_tokenizer_path,
)
from leadtally.llm.line_dedup import LineIndex
from leadtally.llm.near_duplicates import drop_near_duplicates
from leadtally.llm.packing import pack, tokenize_and_split
from leadtally.llm.quality import drop_low_quality
from leadtally.llm.toxicity import drop_toxic
from leadtally.scratch import run_staged_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and the labels in ``data_dir``, then drop toxic documents.

    Texts are scored in full; null or empty texts have no terms. A score of exactly 0.5 is dropped, and duplicate rows
    get the same result.
    """
    set_arrow_batch_limit(spark)
    return drop_toxic(docs, train_toxicity_model(docs, data_dir))


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside the perplexity range for their language.

    Null and empty texts are dropped as too short. Texts exactly at a threshold are kept, duplicate rows get the same
    result, and there is no maximum length.
    """
    return drop_low_quality(docs)


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in its first document, and recompute ``n_chars``.

    No document is dropped, even if very long or empty. Null texts stay null; rows sharing an id count as one document.
    """
    return (
        LineIndex.of(docs)
        .deduplicate(docs, record=False)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, based on 80% overlap of five-word shingles.

    The threshold is inclusive and applies to full texts. Null and empty texts never match and are kept. Duplicate rows
    are reduced to one.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and position in a 2048-token sequence.

    A null or empty text becomes one end token, long texts are split into chunks, and duplicate rows are each packed.
    """
    return pack(tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, deleting intermediate tables once consumed."""
    steps = (partial(stage_fn, spark, data_dir=data_dir) for _, stage_fn in STAGES)
    with arrow_batch_limit(spark):
        return run_staged_steps(read_table(spark, data_dir, "documents"), steps)
