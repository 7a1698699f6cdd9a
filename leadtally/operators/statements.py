"""Statements with numbered rows and footers. A single statement may be far too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.operators.joins import broadcast_if_small
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

DETAIL = "DETAIL"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str = "row_no",
) -> DataFrame:
    """Number each group's rows from 1 by ``order``, which must be unique within the group. ``keys`` must be non-null.

    A window function would sort a whole group in one task. Instead, the rows are range-partitioned evenly, numbered
    within each sorted partition, and offset by the group's row counts in earlier partitions. The partitions are
    materialized before counting, so recomputation after executor loss cannot move rows between them.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = summarize(
        partitioned,
        [*keys, "_range"],
        size=F.count("*"),
        last_position=F.max("_position"),
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partition_sizes.select(
        *keys, "_range", (cumulative_count - F.col("last_position")).alias("_shift")
    )
    numbered = partitioned.join(broadcast_if_small(offsets), [*keys, "_range"])
    return numbered.select(
        *df.columns, F.expr("_position + _shift").alias(output_column)
    )


def build_statement(
    detail: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    footers: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Build one statement per key: numbered ``DETAIL`` rows, then footers that continue the numbering.

    ``footers`` maps each footer's ``row_type`` to its aggregate expressions by column name. Its other columns are null.
    """
    numbered = number_rows(detail, keys, order)
    footer_structs = [
        F.struct(
            (F.count("*") + position).alias("row_no"),
            F.lit(row_type).alias("row_type"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        for position, (row_type, measures) in enumerate(footers.items(), start=1)
    ]
    footer_rows = summarize(numbered, keys, footers=F.array(*footer_structs)).select(
        *keys, F.inline("footers")
    )
    statement = numbered.withColumn("row_type", F.lit(DETAIL)).unionByName(
        footer_rows, allowMissingColumns=True
    )
    return statement.select(
        *keys,
        "row_no",
        "row_type",
        *(name for name in detail.columns if name not in keys),
    )
