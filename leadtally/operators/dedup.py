"""Skew-tolerant deduplication and duplicate detection that avoid sending all rows for a key to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.operators.joins import lookup


def keep_last_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the last row per key when sorted by ``order``, with nulls first.

    ``order`` must break all ties between distinct rows. Aggregates passed as ``measures`` are computed over all rows
    for the key and replace columns of the same name.
    """
    return _reduce_by_key(df, keys, order, F.max, F.max_by, measures)


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key when sorted by ``order``, which must end in a unique column.

    Rows with a null in any key column are not considered duplicates and are always kept.
    """
    null_key_group = F.when(
        F.array_contains(F.array(*map(F.isnull, keys)), True), F.col(order[-1])
    )
    keyed_df = df.withColumn("_own_group", null_key_group)
    return _reduce_by_key(
        keyed_df, [*keys, "_own_group"], order, F.min, F.min_by, {}
    ).drop("_own_group")


def first_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the earliest ``time_col`` per non-null key, including ties. Nulls count as earliest."""
    return _filter_to_extreme_time(
        df, keys, time_col, F.when(F.every(F.isnotnull(time_col)), F.min(time_col))
    )


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` per non-null key, including ties. Nulls count as earliest."""
    return _filter_to_extreme_time(df, keys, time_col, F.max(time_col))


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose non-null key occurs more than once, with the key's row count as ``group_size``."""
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("group_size")).filter("group_size > 1")
    )
    return lookup(df, duplicate_keys, keys, "inner")


def _filter_to_extreme_time(
    df: DataFrame, keys: Sequence[str], time_col: str, time_agg: Column
) -> DataFrame:
    target_times = df.groupBy(*keys).agg(time_agg.alias("_chosen"))
    return (
        lookup(df, target_times, keys, "inner")
        .filter(F.equal_null(time_col, "_chosen"))
        .drop("_chosen")
    )


def _reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_or_max: Callable[[Column], Column],
    min_or_max_by: Callable[[str, Column], Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    # Use one aggregate per value column, so that Spark can prune the columns the caller never reads.
    sort_key = F.struct(*order)
    value_aggs = {
        name: min_or_max_by(name, sort_key)
        for name in df.columns
        if name not in (*keys, *order)
    }
    aggregates = {"_position": min_or_max(sort_key), **value_aggs, **measures}
    reduced = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    output_cols = dict.fromkeys([*df.columns, *measures])
    return reduced.select(
        *(f"_position.{name}" if name in order else name for name in output_cols)
    )
