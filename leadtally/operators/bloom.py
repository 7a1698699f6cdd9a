"""Pre-filter a very large table by a set of keys before any shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_by_shuffle,
)
from leadtally.scratch import stage

WORD_BITS = 64
BITS_PER_KEY = 16
NUM_HASHES = 5
MAX_FILTER_BYTES = 32 << 20


def might_contain(keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Column:
    """Build a Bloom filter from materialized keys, as a predicate on columns with the same names and types.

    There are no false negatives, and the false positive rate is about 0.5%. That rate rises once the keys need more
    than ``max_bytes``. If the filter would be saturated, it is not built and every row passes. All bits for a key fall
    in one word, so the filter is built with a ``bit_or`` per word and probed with one array lookup in generated code.
    """
    n_keys = keys_df.count()
    n_words = min(n_keys * BITS_PER_KEY // WORD_BITS + 1, max_bytes * 8 // WORD_BITS)
    if 2 * n_keys > n_words * WORD_BITS:
        return F.lit(True)

    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(n_words)).cast("int")
    positions = (
        (F.shiftrightunsigned(key_hash, 32 + 6 * i) % WORD_BITS).cast("int")
        for i in range(NUM_HASHES)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )

    nonzero_indices, word_masks = (
        keys_df.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_indices.to_numpy()] = word_masks.to_numpy()
    filter_df = keys_df.sparkSession.createDataFrame(pa.table({"words": [words]}))
    return F.bitwise_not(F.get(filter_df.scalar(), word_index)).bitwiseAND(mask) == 0


def filter_by_keys(
    facts: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply ``transform``, which must be row-wise and preserve the keys, to the ``facts`` whose key is in ``keys_df``.

    A small key set is broadcast. If it is large, or the session has broadcast joins disabled, a Bloom filter is used
    instead: only the rows that pass it are transformed and then shuffled for the exact join. In both cases the cost
    scales with the number of matches rather than the size of ``facts``.
    """
    cast_keys = (
        F.col(key).try_cast(facts.schema[key].dataType).alias(key) for key in keys
    )
    distinct_keys = keys_df.select(*cast_keys).dropna().distinct()
    if not facts.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        if (
            broadcast_keys := broadcast_if_small(distinct_keys, max_broadcast_rows)
        ) is not distinct_keys:
            return transform(
                facts.join(broadcast_keys, list(keys), "left_semi").select(
                    *facts.columns
                )
            )

    # Use an inner join: Spark would push a semi-join below the transform and shuffle the raw rows.
    staged_keys = stage(distinct_keys)
    return lookup_by_shuffle(
        transform(facts.filter(might_contain(staged_keys))), staged_keys, keys, "inner"
    )
