"""Five heuristic document filters and the metrics they use."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm.batches import (
    chunked_udf,
    to_flat_bytes,
    offsets_to_segment_ids,
    arrow_batch_limit,
    split_words,
)
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
CHUNK_BYTES = 256 << 10
COUNTS = ("words", "distinct_words", "code_points", "capitals", "symbols")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_document_metrics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each row's ``doc_id``, ``passthrough_columns`` and a ``measures`` struct of metrics for its full text.

    The struct holds the :data:`COUNTS` and a ``copied`` flag, set when the same text has a smaller id anywhere in the
    table. Null text is treated as empty. Rows that share an id are not duplicates of each other, and rows with a null
    id are ignored by duplicate detection. Only a digest of each text is shuffled.
    """
    schema = ", ".join(f"{name}: bigint" for name in COUNTS)
    counts = chunked_udf(_counts, f"struct<{schema}>", CHUNK_BYTES)("text")
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    with arrow_batch_limit(docs.sparkSession):
        doc_metrics = stage(
            docs.select(F.struct("doc_id", *passthrough_columns), counts, digest).toDF(
                "row", "counts", "digest"
            )
        )

    duplicate_groups = summarize(
        doc_metrics, ["digest"], first_id=F.min("row.doc_id"), copies=F.count("*")
    ).filter("copies > 1")
    is_duplicate = (F.col("row.doc_id") > F.col("first_id")).eqNullSafe(True)
    metrics = F.col("counts").withField("copied", is_duplicate).alias("measures")
    return lookup(doc_metrics, duplicate_groups, ["digest"]).select("row.*", metrics)


def filter_failure_conditions() -> dict[str, Column]:
    """Return the failure predicates: too short (A), repetitive (B), excess uppercase (C), markup (D), duplicate (E)."""
    metrics = F.col("measures")
    return {
        "A": metrics["words"] < MIN_WORDS,
        "B": 100 * metrics["distinct_words"] < MIN_DISTINCT_PERCENT * metrics["words"],
        "C": 100 * metrics["capitals"] > MAX_CAPITAL_PERCENT * metrics["code_points"],
        "D": metrics["symbols"] > 0,
        "E": metrics["copied"],
    }


def _counts(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    data, byte_offsets = to_flat_bytes(texts)
    doc_word_keys = np.sort(
        offsets_to_segment_ids(offsets) << 32
        | pc.dictionary_encode(words).indices.to_numpy()
    )

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), byte_offsets))

    columns = [
        np.diff(offsets),
        np.bincount(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] >> 32,
            minlength=len(texts),
        ),
        pc.utf8_length(texts).fill_null(0).to_numpy(),
        count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        count_per_text(_IS_SYMBOL[data]),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], COUNTS
    )
