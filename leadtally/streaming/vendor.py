"""Streaming ingestion of the e-signature vendor's workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.summaries import summarize
from leadtally.plans.esign.vendor import (
    get_file_outcomes,
    quarantined_files,
    scan_vendor_files,
    vendor_signings,
)
from leadtally.sources.stored import BatchStore, is_replay
from leadtally.sources.workbooks import LOADED, SCANNED_SCHEMA
from leadtally.streaming.job import StreamingJob


class VendorIngestJob(StreamingJob):
    """Appends every file's rows exactly once. Invalid files are quarantined without failing the stream.

    Each micro-batch's rows and file outcomes are written together, so they are always consistent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._sheets = BatchStore(spark, f"{folder}/sheets", SCANNED_SCHEMA)

    def changes(self, files: DataFrame) -> DataFrame:
        """Pass the files through unparsed, so that a replayed micro-batch is not parsed again."""
        return files

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse and append the micro-batch's workbooks, unless the batch is a replay."""
        if not is_replay(batch_id, self._sheets.last_finished()):
            self._sheets.write(scan_vendor_files(batch_df), batch_id)

    def signings(self) -> DataFrame:
        """Return all signing records loaded so far."""
        return vendor_signings(self._sheets.read())

    def quarantine(self) -> DataFrame:
        """Return the files that failed to load, with the failure reason."""
        return quarantined_files(get_file_outcomes(self._sheets.read()))

    def result(self) -> DataFrame:
        """Return file and row counts per month."""
        sheets = self._sheets.read()
        file_stats = summarize(
            get_file_outcomes(sheets),
            ["file_month"],
            files=F.count("*"),
            bad_files=F.count_if(F.col("status") != LOADED),
            empty_files=F.count_if(F.col("data_rows") == 0),
            last_landed_at=F.max("landed_at"),
        )
        row_stats = summarize(
            vendor_signings(sheets),
            ["file_month"],
            loaded_rows=F.count("*"),
            phones=F.count_distinct("phone_number"),
        )
        monthly_stats = file_stats.join(row_stats, "file_month", "left").fillna(0)
        return monthly_stats.select(
            "file_month",
            "files",
            "bad_files",
            "empty_files",
            "loaded_rows",
            "phones",
            "last_landed_at",
        )
