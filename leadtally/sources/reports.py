"""Write and read reports partitioned by month.

A monthly report is stored under ``<folder>/month=yyyy-MM/``, or ``<folder>/month=yyyy-MM/section=<name>/`` if it is
also partitioned by section. Publishing a month overwrites only that month's partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from leadtally.folders import Folder
from leadtally.functions import ColumnOrName
from leadtally.functions.dates import format_month
from leadtally.operators.conform import empty_table
from leadtally.session import run_concurrently

# UTF-8 CSV with a header row. Preserves quotes, commas, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}

# Spark reads "" as null unless nullValue is set to another string. This Unicode noncharacter is never valid text.
_NULL_SENTINEL = "\uffff"


@dataclass(frozen=True)
class Report:
    """A DataFrame and the options for publishing it by month.

    ``month`` names a date or ``yyyy-MM`` column. ``split_by`` names the column that partitions rows into sections;
    those in ``sections`` are written even when empty. ``order_by`` sorts rows across files, in file name order.
    ``hidden`` columns are used only for partitioning or sorting and are dropped from the output.
    """

    rows: DataFrame
    month: str = "statement_month"
    split_by: str | None = None
    sections: Sequence[str] = ()
    order_by: Sequence[ColumnOrName] = ()
    hidden: Sequence[str] = ()
    file_format: str = "csv"


def publish_months(
    reports: Mapping[str, Report], out_dir: str, months: Sequence[str]
) -> dict[str, int]:
    """Overwrite ``months`` in each named report under ``out_dir`` and return the row count written per report.

    An empty month or section gets a header-only file, so resolved exceptions from earlier runs are removed.
    """
    spark = next(iter(reports.values())).rows.sparkSession
    writes = (
        partial(_publish, report, Folder(spark, f"{out_dir}/{name}"), months)
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, writes), strict=True))


def write_reports(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    file_format: str = "csv",
    *,
    replace: bool = False,
) -> None:
    """Write each table in full to ``<out_dir>/<name>``. Fails if that path exists, unless ``replace`` is set."""
    spark = next(iter(tables.values())).sparkSession
    mode = "overwrite" if replace else "errorifexists"
    writers = {
        name: _create_writer(df.hint("rebalance"), file_format).mode(mode)
        for name, df in tables.items()
    }
    run_concurrently(
        spark,
        (partial(writer.save, f"{out_dir}/{name}") for name, writer in writers.items()),
    )


def scan_csv(
    spark: SparkSession, path: str, schema: str, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV files that have a header row. The job fails if a header or value does not match ``schema``."""
    return _create_reader(spark, schema, "csv", keep_empty_text).load(path)


def scan_months(
    spark: SparkSession,
    path: str,
    schema: str,
    months: Sequence[str] | None = None,
    *,
    file_format: str = "csv",
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a report's published ``months`` (default: all), including the ``month`` partition column."""
    schema_with_month = f"{schema}, month string"
    published_months = Folder(spark, path).partitions("month")
    partition_paths = [
        f"{path}/month={month}"
        for month in published_months
        if months is None or month in months
    ]
    if not partition_paths:
        return empty_table(spark, schema_with_month)
    return (
        _create_reader(spark, schema_with_month, file_format, keep_empty_text)
        .option("basePath", path)
        .load(partition_paths)
        .drop("section")
    )


def _publish(report: Report, folder: Folder, months: Sequence[str]) -> int:
    df = report.rows
    is_date = isinstance(df.schema[report.month].dataType, DateType)
    partition_cols = {
        "month": format_month(report.month) if is_date else F.col(report.month)
    }
    if report.split_by:
        partition_cols["section"] = F.coalesce(
            F.nullif(report.split_by, F.lit("")), F.lit("unnamed")
        )
    df = df.withColumns(partition_cols)

    # Either shuffle splits a large month across many tasks and coalesces a small one into a few files.
    df = (
        df.orderBy(*partition_cols, *report.order_by)
        if report.order_by
        else df.hint("rebalance", *partition_cols)
    )
    observation = Observation()
    df = df.observe(
        observation,
        F.count("*").alias("rows"),
        F.collect_set(F.array(*partition_cols)).alias("places"),
    )
    writer = _create_writer(df.drop(*report.hidden), report.file_format)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).save(folder.path)

    written_partitions = {tuple(partition) for partition in observation.get["places"]}
    if unwritten_paths := _find_unwritten_folders(
        report, folder, months, written_partitions
    ):
        empty_df = report.rows.drop(*report.hidden).limit(0)
        run_concurrently(
            folder.spark,
            (
                partial(_create_writer(empty_df, report.file_format).save, path)
                for path in unwritten_paths
            ),
        )
    return observation.get["rows"]


def _find_unwritten_folders(
    report: Report,
    folder: Folder,
    months: Sequence[str],
    written_partitions: set[tuple[str, ...]],
) -> list[str]:
    """Return the partition paths in ``months`` that received no rows, and so are either missing or stale."""
    if not report.split_by:
        return [
            f"{folder.path}/month={month}"
            for month in months
            if (month,) not in written_partitions
        ]
    return [
        f"{folder.path}/month={month}/section={section}"
        for month in months
        for section in {
            *report.sections,
            *(folder / f"month={month}").partitions("section"),
        }
        if (month, unquote(section)) not in written_partitions
    ]


def _create_reader(
    spark: SparkSession, schema: str, file_format: str, keep_empty_text: bool
) -> DataFrameReader:
    reader = spark.read.format(file_format).schema(schema)
    if file_format != "csv":
        return reader
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    return reader.options(
        **CSV_OPTIONS,
        nullValue=null_value,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.format(file_format)
        .options(**(CSV_OPTIONS if file_format == "csv" else {}))
        .mode("overwrite")
    )
