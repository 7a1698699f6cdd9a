"""Aggregations over labelled training examples, each represented as a set of feature indices.

Limiting the number of examples does not bound their size, since one long text can have any number of features. The
examples are therefore staged and measured first. Small datasets are collected to the driver once, since a Spark job per
training iteration would be dominated by overhead. Larger ones stay on the executors, which return only sums. Both paths
process every example.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.llm.batches import iter_chunk_slices
from leadtally.scratch import stage

# At 12 bytes per (example, feature) pair, this is 24 MB on the driver.
MAX_GATHERED_ENTRIES = 2_000_000


@dataclass(frozen=True)
class Block:
    """A batch of examples with ``labels`` and ``counts``. ``rows`` and ``features`` are sparse COO matrix indices."""

    rows: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table | pa.RecordBatch) -> "Block":
        """Build a block from the ``features``, ``label`` and ``count`` columns."""
        entries = pc.list_parent_indices(examples["features"]), pc.list_flatten(
            examples["features"]
        )
        return cls(
            *(
                column.to_numpy()
                for column in (*entries, examples["label"], examples["count"])
            )
        )

    def per_example(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each example."""
        return np.bincount(self.rows, weights[self.features], len(self.labels))

    def per_feature(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the per-example ``values`` for each feature, weighted by example count."""
        return np.bincount(self.features, (self.counts * values)[self.rows], n_features)


class TrainingExamples:
    """Deduplicated training examples with occurrence counts.

    Each input row must have a non-null array of distinct ``features`` and a non-null ``label``. If ``at_most`` is set,
    up to that many distinct examples are sampled by hash.
    """

    def __init__(self, rows: DataFrame, at_most: int | None = None) -> None:
        deduplicated = rows.groupBy(
            "features", F.col("label").cast("double").alias("label")
        ).count()
        staged = stage(deduplicated.withColumn("lot", F.xxhash64("features", "label")))
        sizes = staged.select("lot", (F.size("features") + 1).alias("size"))
        sampled = sizes if at_most is None else sizes.orderBy("lot").limit(at_most)
        max_hash, n_entries = sampled.agg(
            F.max("lot"), F.zeroifnull(F.sum("size"))
        ).first()

        self._stored = staged.filter(F.col("lot") <= F.lit(max_hash))
        self._gathered = (
            Block.of(self._stored.toArrow().sort_by("lot"))
            if n_entries <= MAX_GATHERED_ENTRIES
            else None
        )

    def total(self, block_fn: Callable[[Block], np.ndarray], length: int) -> np.ndarray:
        """Sum ``block_fn`` over all examples. It must return a vector of the given ``length`` for any block."""
        if self._gathered is not None:
            return block_fn(self._gathered)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                Block.of(batch[chunk])
                for batch in batches
                for chunk in iter_chunk_slices(batch["features"])
            )
            sums = sum(map(block_fn, blocks), np.zeros(length))
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

        totals = (
            self._stored.mapInArrow(sum_partition, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        indices, values = (column.to_numpy() for column in totals.toArrow().columns)
        return np.bincount(indices, values, length)
