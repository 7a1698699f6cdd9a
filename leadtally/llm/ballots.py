"""Fit the label model to a DataFrame of votes, for any number of labelling functions and documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm.batches import chunked_udf
from leadtally.llm.label_model import (
    PosteriorFn,
    LabelModel,
    fit_label_model,
    pair_counts,
)
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

MAX_DRIVER_CELLS = 500_000
LABEL_VALUES = {"unlabelled": None, "negative": 0, "positive": 1}


def fit_label_model_from_votes(
    votes_df: DataFrame, n_lfs: int, local_cells: int = MAX_DRIVER_CELLS
) -> LabelModel:
    """Fit a label model to the ``votes`` and ``label`` columns of all rows.

    ``votes`` holds the ascending indices of the labelling functions (LFs) that fire, and ``label`` is 0, 1 or null.
    The most frequent vote patterns, up to ``local_cells`` cells (patterns times LFs), are processed on the driver.
    Statistics for the rest are aggregated on the executors. The split only affects the number of Spark jobs.
    """
    vote_counts = stage(
        summarize(
            votes_df,
            ["votes"],
            **{
                name: F.count_if(_has_label(label))
                for name, label in LABEL_VALUES.items()
            },
        )
    )
    max_driver_patterns = local_cells // n_lfs
    top_patterns = vote_counts.orderBy(-sum(map(F.col, LABEL_VALUES)), "votes").limit(
        max_driver_patterns
    )
    if len(driver_patterns := top_patterns.toArrow()) < max_driver_patterns:
        return fit_label_model(*_vote_counts_to_arrays(driver_patterns, n_lfs))
    rare_patterns = stage(vote_counts.join(top_patterns, "votes", "left_anti"))

    def aggregate_rare_counts(posterior_fn: PosteriorFn | None) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_counts = pair_counts(
                    *_vote_counts_to_arrays(batch, n_lfs), posterior_fn
                ).ravel()
                yield pa.record_batch(
                    {"cell": np.arange(len(doc_counts)), "docs": doc_counts}
                )

        totals = np.zeros((2, n_lfs + 1, n_lfs + 1))
        for cell, doc_count in (
            rare_patterns.mapInArrow(count_partition, "cell bigint, docs double")
            .groupBy("cell")
            .sum("docs")
            .collect()
        ):
            totals.flat[cell] = doc_count
        return totals

    return fit_label_model(
        *_vote_counts_to_arrays(driver_patterns, n_lfs), aggregate_rare_counts
    )


def posterior_probability(model: LabelModel) -> Column:
    """Return the posterior probability of label 1 given each row's ``votes``."""
    return chunked_udf(
        lambda votes: pa.array(
            model.posterior(_to_vote_matrix(votes, len(model.parents)))
        ),
        "double",
    )("votes")


def _has_label(label: int | None) -> Column:
    return F.col("label").eqNullSafe(label)


def _vote_counts_to_arrays(
    vote_counts: pa.Table | pa.RecordBatch, n_lfs: int
) -> list[np.ndarray]:
    return [
        _to_vote_matrix(vote_counts["votes"], n_lfs),
        *(vote_counts[name].to_numpy() for name in LABEL_VALUES),
    ]


def _to_vote_matrix(votes: pa.Array | pa.ChunkedArray, n_lfs: int) -> np.ndarray:
    matrix = np.zeros((len(votes), n_lfs), np.int64)
    matrix[
        pc.list_parent_indices(votes).to_numpy(), pc.list_flatten(votes).to_numpy()
    ] = 1
    return matrix
