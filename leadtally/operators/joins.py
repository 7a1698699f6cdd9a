"""Skew-tolerant joins that stay parallel on hot keys. Null join keys never match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 50_000
HOT_KEY_ROWS = 500_000

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A table that was just aggregated on the join keys does
    not meet that condition. Joining on computed copies of the keys does, and adds no cost to a broadcast join.
    """
    key_copies = {
        f"_key_{index}": F.greatest(key, key) for index, key in enumerate(keys)
    }
    return (
        facts.withColumns(key_copies)
        .join(table.withColumns(key_copies).drop(*keys), list(key_copies), how)
        .drop(*key_copies)
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both sides grow with the input.

    Spark estimates a table's size from its compressed files. Keys compress so well that a table estimated to be
    small enough to broadcast can take thirty times that size in driver memory.
    """
    return df.hint("merge")


def lookup_by_shuffle(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` as a shuffle join, for a ``table`` that grows with the facts. See :func:`hint_shuffle_join`."""
    return lookup(facts, hint_shuffle_join(table), keys, how)


def lookup_in_buckets(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` against a ``table`` bucketed by the first join key, shuffling only the facts.

    AQE cannot split a bucket's task, so hot keys (those with more than :data:`HOT_KEY_ROWS` fact rows, and therefore
    few) are collected first. Their facts use the regular lookup against the table filtered to those keys.
    """
    bucket_key, *other_keys = keys
    right_keys = {name: f"_their_{name}" for name in keys}
    # An equality predicate on the other keys would make Spark shuffle both sides by all join keys.
    join_conditions = [
        F.col(bucket_key) == F.col(right_keys[bucket_key]),
        *(F.col(name).between(*[F.col(right_keys[name])] * 2) for name in other_keys),
    ]

    def join_bucketed(df: DataFrame) -> DataFrame:
        return df.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
            *right_keys.values()
        )

    if not (
        hot_keys := facts.groupBy(bucket_key)
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS)
        .collect()
    ):
        return join_bucketed(facts)
    is_hot = F.isnull(bucket_key) | F.col(bucket_key).isin(
        [value for value, _ in hot_keys if value is not None]
    )
    return join_bucketed(facts.filter(~is_hot)).unionByName(
        lookup(facts.filter(is_hot), table.filter(is_hot), keys, how)
    )


def semi_join(facts: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(facts, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(facts: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup(facts, other.select(*keys).distinct(), keys, "left_anti")


def flag_present(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null boolean column ``flag`` indicating whether the row's key exists in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag, F.lit(True))
    return lookup(facts, existing_keys, keys).withColumn(flag, F.isnotnull(flag))


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames when the right side may be skewed.

    Spark can split a hot key on either side of an inner join but only on the left of a left join, so this unions
    an inner join with the unmatched left rows.
    """
    unmatched = anti_join(left, right, keys)
    return lookup(left, right, keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def semi_join_or_filter(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows whose key exists in ``other`` or that satisfy ``condition``, without duplicating any row."""
    return (
        flag_present(facts, other, keys, "_present")
        .filter(F.col("_present") | condition)
        .drop("_present")
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Compare two versions of a table that has one row per key, and return the keys that differ.

    ``change_kind`` is ``added``, ``withdrawn`` or ``changed``. The structs ``old`` and ``new`` hold the compared
    columns of each side. The comparison is null-safe.
    """
    before = old.select(*keys, F.struct(*compare_columns).alias("old"))
    after = new.select(*keys, F.struct(*compare_columns).alias("new"))
    kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "withdrawn")
        .otherwise("changed")
    )
    return (
        before.join(after, list(keys), "full")
        .filter(~F.equal_null("old", "new"))
        .withColumn("change_kind", kind)
    )


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly evaluate a narrow table and mark it for broadcast if it has at most ``max_rows`` rows.

    Spark cannot tell at planning time that an aggregate will be small, and would shuffle the other side of the join
    before the size is known. A larger table is returned unchanged and uses a shuffle join.
    """
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))
