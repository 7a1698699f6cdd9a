"""Ingest workbooks from the vendor's landing folder. Output goes to ``<out_dir>/esign``."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.scratch import resolve_output_folder, stage
from leadtally.session import run_concurrently
from leadtally.sources.lake import Lake
from leadtally.sources.reports import Report, publish_months, write_reports
from leadtally.sources.workbooks import (
    LOADED,
    Sheet,
    data_rows,
    scan_workbooks,
    get_sheet_summaries,
)

FILE_NAME_PATTERN = r"^esign_([0-9]{4}-(?:0[1-9]|1[0-2]))_[0-9]+\.xlsx\z"
SIGNINGS_SHEET = Sheet(
    ("phone_number", "last_time_signing"), optional=("last_time_signing",)
)


def is_vendor_file() -> Column:
    """Check whether the file name matches the vendor's naming pattern, which excludes ad hoc copies."""
    return F.col("file_name").rlike(FILE_NAME_PATTERN)


def file_month() -> Column:
    """Extract the ``yyyy-MM`` month from a vendor file name."""
    return F.regexp_extract("file_name", FILE_NAME_PATTERN, 1).alias("file_month")


def scan_vendor_files(files: DataFrame) -> DataFrame:
    """Read the first sheet of every vendor file."""
    return scan_workbooks(
        files.filter(is_vendor_file()), F.lit("vendor"), {"vendor": [SIGNINGS_SHEET]}
    )


def vendor_signings(scanned: DataFrame) -> DataFrame:
    """Return one row per vendor-reported signing, including duplicates."""
    columns = (
        F.col("cells")[index].alias(name)
        for index, name in enumerate(SIGNINGS_SHEET.headers)
    )
    signings = data_rows(scanned).select("file_name", "row_no", file_month(), *columns)
    return signings.withColumn("signed_month", F.substring("last_time_signing", 1, 7))


def get_file_outcomes(scanned: DataFrame) -> DataFrame:
    """Return one row per vendor file with its load status, row count and any error."""
    return get_sheet_summaries(scanned).select(
        "file_name", file_month(), "landed_at", "status", "problem", "data_rows"
    )


def quarantined_files(outcomes: DataFrame) -> DataFrame:
    """Return the files that are unreadable or have no header row."""
    return outcomes.filter(F.col("status") != LOADED).drop("data_rows")


def profile_columns(scanned: DataFrame) -> DataFrame:
    """Return the populated cell count for each named, non-empty column in each file."""
    columns = get_sheet_summaries(scanned).select(
        "*", F.posexplode(F.arrays_zip("cells", "names", "filled"))
    )
    exprs = [
        "pos + 1 AS column_no",
        "col.cells AS raw_name",
        "col.names AS clean_name",
        "col.filled",
        "data_rows",
    ]
    return columns.filter("col.names IS NOT NULL AND col.filled > 0").selectExpr(
        "file_name", *exprs
    )


def ingest_vendor_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load vendor workbooks into a table partitioned by month, report skipped files and return the loaded rows."""
    files = Lake(spark, data_dir).files("vendor_files")
    folder = f"{resolve_output_folder(spark, out_dir)}/esign"
    scanned = stage(scan_vendor_files(files))
    signings = vendor_signings(scanned)
    outcomes = get_file_outcomes(scanned)
    months = [month for (month,) in outcomes.select("file_month").distinct().collect()]
    loaded = {"vendor_signings": Report(signings, "file_month", file_format="parquet")}
    skipped = {
        "quarantined_files": quarantined_files(outcomes),
        "ignored_files": files.filter(~is_vendor_file()).select(
            "file_name", "landed_at"
        ),
    }
    writes = [
        partial(publish_months, loaded, folder, months),
        partial(write_reports, skipped, folder, replace=True),
    ]
    run_concurrently(spark, writes)
    return signings


def workbook_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the populated columns of each delivered workbook to help detect schema drift."""
    return profile_columns(
        scan_vendor_files(Lake(spark, data_dir).files("vendor_files"))
    )
