"""Partition a lake by month, so a single-month run reads only that month and its lookback window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import InputError, reconcile
from leadtally.functions.dates import utc_day
from leadtally.operators.conform import union_with_source
from leadtally.operators.summaries import summarize
from leadtally.scratch import resolve_output_folder
from leadtally.session import run_concurrently
from leadtally.sources.lake import SENT_MONTH, Lake
from leadtally.sources.schemas import SCHEMAS, STATEMENT_TABLES

PARTITION_COLUMNS = {
    "leads": SENT_MONTH,
    **dict.fromkeys(STATEMENT_TABLES, "statement_month"),
}


def partition_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy a lake with its leads and statements partitioned by month, and return the row count of each partition.

    Any job can use the copy as its ``data_dir``. Leads that were never sent have a null month.
    """
    source = Lake(spark, data_dir)
    target = Lake(spark, resolve_output_folder(spark, out_dir))
    if existing_tables := target.tables():
        raise InputError(f"{target.folder} already holds {', '.join(existing_tables)}")
    tables = {name: source[name] for name in {*PARTITION_COLUMNS, *source.tables()}}
    tables["leads"] = tables["leads"].withColumn(
        SENT_MONTH, F.trunc(utc_day("sent_at"), "month")
    )

    def write_table(name: str) -> None:
        partition_cols = [PARTITION_COLUMNS[name]] if name in PARTITION_COLUMNS else []
        tables[name].hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(target.path(name))
        reconcile(
            f"rows of the copy of {name}", tables[name].count(), target[name].count()
        )

    run_concurrently(
        spark, (partial(write_table, name) for name in SCHEMAS if name in tables)
    )
    months = {
        name: spark.read.schema(tables[name].schema)
        .parquet(target.path(name))
        .select(F.col(column).alias("month"))
        for name, column in PARTITION_COLUMNS.items()
    }
    return summarize(
        union_with_source(months, "table_name"),
        ["table_name", "month"],
        entries=F.count("*"),
    )
