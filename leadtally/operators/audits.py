"""Key profiling, completeness checks and two-party reconciliation. Each check returns a DataFrame of findings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.functions.money import safe_divide
from leadtally.operators.conform import values_to_df, union_with_source, union_all
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize


def profile_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null and duplicate counts for every column of the named tables, one row per ``table.column``."""
    values = union_all(
        df.select(
            *(
                F.col(column).cast("string").alias(f"{name}.{column}")
                for column in df.columns
            )
        ).unpivot([], None, "key_name", "value")
        for name, df in tables.items()
    )
    value_counts = summarize(values, ["key_name", "value"], size=F.count("*"))

    # Add an uncounted placeholder row per key, so that keys of empty tables are reported too.
    key_names = [
        f"{name}.{column}" for name, df in tables.items() for column in df.columns
    ]
    placeholders = values_to_df(values.sparkSession, key_names, "key_name string")

    group_size = F.when(F.isnotnull("value"), F.col("size"))
    return summarize(
        union_all([value_counts, placeholders]),
        ["key_name"],
        total_rows=F.sum("size"),
        null_rows=F.sum(F.when(F.isnull("value"), F.col("size"))),
        distinct_keys=F.count("value"),
        repeated_keys=F.count_if(group_size > 1),
        repeated_rows=F.sum(F.when(group_size > 1, group_size)),
        largest_group=F.max(group_size),
    ).fillna(0)


def measure_completeness(
    df: DataFrame, keys: Sequence[str], stages: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the non-null values of each identifier per group and process stage, in a single pass.

    ``stages`` maps each stage to the identifiers it reports, and each identifier to its column at that stage.
    """
    counts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.count(column).alias("filled"),
        )
        for stage, identifiers in stages.items()
        for name, column in identifiers.items()
    ]
    return (
        summarize(df, keys, total_rows=F.count("*"), counts=F.array(*counts))
        .select("*", F.inline("counts"))
        .select(*keys, "stage", "column_name", "total_rows", "filled")
        .withColumn("filled_share", safe_divide("filled", "total_rows"))
    )


def count_by_side(
    ours: DataFrame, theirs: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the row counts ``our_count`` and ``their_count`` per key, plus any ``measures`` over both sides.

    The sides are unioned and grouped rather than joined, so keys duplicated on both sides cause no fan-out.
    """
    return summarize(
        union_with_source({"ours": ours, "theirs": theirs}, "_side"),
        keys,
        our_count=F.count_if(F.col("_side") == "ours"),
        their_count=F.count_if(F.col("_side") == "theirs"),
        **measures,
    )


def find_one_sided_keys(
    ours: DataFrame, theirs: DataFrame, key: str, **measures: Column
) -> DataFrame:
    """Return the :func:`count_by_side` rows for non-null keys present on only one side."""
    counts = count_by_side(ours, theirs, [key], **measures)
    return counts.filter(F.isnotnull(key)).filter("our_count = 0 OR their_count = 0")


def find_one_sided_duplicates(
    ours: DataFrame, theirs: DataFrame, key: str
) -> DataFrame:
    """Return the :func:`count_by_side` rows for non-null keys duplicated on exactly one side."""
    counts = count_by_side(ours.select(key), theirs.select(key), [key])
    return counts.filter(F.isnotnull(key)).filter(
        "(our_count > 1) != (their_count > 1)"
    )


def explain_unmatched(
    unmatched: DataFrame, key: str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a non-null boolean column for each table in ``sources``, indicating whether it contains the row's key."""
    source_keys = union_with_source(
        {name: df.select(key) for name, df in sources.items()}, "_seen_in"
    )
    flags = summarize(
        source_keys,
        [key],
        **{name: F.bool_or(F.col("_seen_in") == name) for name in sources},
    )
    return lookup(unmatched, flags, [key]).fillna(False, subset=list(sources))
