"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.scratch import stage

# With two 64-bit columns, this many rows make a broadcast table of a few dozen megabytes.
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
KEYED_ROW_BYTES = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array as a single constant-folded literal rather than one expression per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    exponents = F.sequence(F.ceil(F.log2(F.size(sorted_array) + 1)), F.lit(0))
    return F.aggregate(exponents, F.lit(0), search_step)


def broadcast_keys_if_small(stored: DataFrame) -> DataFrame:
    """Count a staged table of short keys and add a broadcast hint if it is small enough; otherwise it is shuffled."""
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_KEYS else stored


def broadcast_lists_if_small(
    stored: DataFrame, array_col: str, item_bytes: int
) -> DataFrame:
    """Like :func:`broadcast_keys_if_small`, but use estimated bytes for a table with a numeric array per key."""
    (estimated_bytes,) = stored.agg(
        F.sum(KEYED_ROW_BYTES + item_bytes * F.size(array_col).cast("bigint"))
    ).first()
    return (
        F.broadcast(stored) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else stored
    )


def stage_keys(keys: DataFrame) -> DataFrame:
    """Stage a table of short keys and apply :func:`broadcast_keys_if_small`."""
    return broadcast_keys_if_small(stage(keys))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate large rows like ``rows.distinct()``, shuffling only those whose hash occurs more than once."""
    row_hash = F.xxhash64(*rows.columns)
    duplicate_hashes = stage_keys(
        rows.groupBy(row_hash.alias("_digest"))
        .count()
        .filter("count > 1")
        .select("_digest")
    )
    unique_rows, duplicate_rows = (
        rows.join(duplicate_hashes, row_hash == F.col("_digest"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def row_key(docs: DataFrame, *content_cols: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and a content hash, which distinguishes rows with duplicate ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(*(docs[name] for name in content_cols)).alias("content"),
    )
