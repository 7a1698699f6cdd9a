"""Incrementally load newly landed lender workbooks into a lake's statement tables.

A load first checkpoints the parsed rows of its new files under ``intake/parsed``, which marks the files as ingested. It
then atomically commits the lines of all four tables, the file log and the quarantined lines. The next load can
therefore resume an interrupted one, with the same line ids and without reparsing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.functions.rules import decode
from leadtally.operators.conform import union_with_source, conform_to_schema, union_all
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.joins import broadcast_if_small
from leadtally.operators.statements import number_rows
from leadtally.operators.summaries import summarize
from leadtally.plans.intake.layouts import LAYOUTS
from leadtally.plans.intake.workbooks import (
    DELIVERY_KEYS,
    REJECTED,
    is_data_row,
    scan_lender_files,
    parse_statement_lines,
    with_delivery,
    with_name_parts,
)
from leadtally.scratch import resolve_output_folder, stage
from leadtally.sources.lake import Lake
from leadtally.sources.manifest import Snapshot
from leadtally.sources.reports import write_reports
from leadtally.sources.schemas import (
    CORRECTIONS,
    FILES,
    LINE_SCHEMA,
    LINEAGE_COLUMNS,
    QUARANTINE,
    STATEMENT_TABLES,
)
from leadtally.sources.stored import BatchStore
from leadtally.sources.workbooks import LOADED, SCANNED_SCHEMA

SUPERSEDED = "superseded"
HELD = "held"
EMPTY = "empty"
CURRENT = "current"


def read_ever_rejected_lines(snapshot: Snapshot) -> DataFrame:
    """Return the latest version of every line ever quarantined, with its ``raw_cells``."""
    return keep_last_by_key(snapshot.read(QUARANTINE), LINEAGE_COLUMNS, ["corrected"])


class StatementStore:
    """The statement tables of the lake in ``folder``, with their load history.

    Reads are pinned to ``snapshot``, which advances with each load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._parsed = BatchStore(
            spark, f"{folder}/intake/parsed", SCANNED_SCHEMA, label="load"
        )
        self.snapshot = Snapshot.of(spark, folder)

    @property
    def lake(self) -> Lake:
        """The lake in this store's folder, as of ``snapshot``."""
        return Lake(self._spark, self._folder, self.snapshot)

    def load(self, files: DataFrame) -> None:
        """Ingest files given as ``file_name``, ``landed_at`` and ``file_bytes``, skipping names already ingested."""
        self.resume()
        ingested = broadcast_if_small(self.files().select("file_name"))
        new_files = (
            with_delivery(files)
            .filter("accepted")
            .join(ingested, "file_name", "left_anti")
        )
        if not new_files.isEmpty():
            self._parsed.write(
                scan_lender_files(new_files.dropDuplicates(["file_name"])),
                self.snapshot.load + 1,
            )
            self._commit_parsed()
        ignored = (
            with_delivery(files).filter("NOT accepted").select("file_name", "landed_at")
        )
        write_reports(
            {"ignored_files": ignored}, f"{self._folder}/intake", replace=True
        )

    def resume(self) -> None:
        """Refresh the snapshot before writing, and complete any interrupted load."""
        lake = Lake(self._spark, self._folder)
        if not lake.snapshot and (
            conflicting_tables := sorted(set(STATEMENT_TABLES) & set(lake.tables()))
        ):
            raise InputError(
                f"{self._folder} already holds {', '.join(conflicting_tables)} from another source"
            )
        self.snapshot = lake.snapshot or self.snapshot
        while self._parsed.has(self.snapshot.load + 1):
            self._commit_parsed()

    def commit(self, lines: DataFrame, records: Mapping[str, DataFrame]) -> None:
        """Atomically append ``lines`` and ``records``, continuing each table's line ids in landing order."""
        numbered = number_rows(
            lines, ["table_name"], ["landed_at", *LINEAGE_COLUMNS], "line_id"
        )
        id_offset = decode(
            "table_name",
            {table: self.snapshot.count(table) for table in STATEMENT_TABLES},
        )
        numbered = numbered.withColumn("line_id", F.col("line_id") + id_offset)
        tables = {
            table: numbered.filter(F.col("table_name") == table)
            for table in STATEMENT_TABLES
        }
        self.snapshot.commit({**tables, **records})
        self.snapshot = Snapshot.of(self._spark, self._folder)

    def compact(self) -> None:
        """Compact the small files left by repeated loads. Rows, line ids and earlier snapshots are unchanged."""
        self.resume()
        self.snapshot.compact()
        self.snapshot = Snapshot.of(self._spark, self._folder)

    def lines(self, table: str) -> DataFrame:
        """Return one table's lines, including held ones, each with its source file, sheet and row."""
        return self.snapshot.read(table)

    def all_lines(self) -> DataFrame:
        """Return the union of all four tables' :meth:`lines`, with their ``table_name``."""
        return union_with_source(
            {table: self.lines(table) for table in STATEMENT_TABLES}, "table_name"
        )

    def files(self) -> DataFrame:
        """Return every ingested file with its ``status`` and line count. Files that failed have a ``problem``."""
        return self.snapshot.read(FILES)

    def rejected_lines(self) -> DataFrame:
        """Return the lines still in quarantine, with their ``bad_columns`` and ``raw_cells``."""
        return read_ever_rejected_lines(self.snapshot).filter(
            F.col("status") == REJECTED
        )

    def corrections(self) -> DataFrame:
        """Return every submitted correction, with its ``outcome`` and the ``raw_cell`` it targets."""
        return self.snapshot.read(CORRECTIONS)

    def deliveries(self) -> DataFrame:
        """Return one row per delivery with its file and line counts and status: superseded, held, empty or current."""
        counts = summarize(
            self.files(),
            DELIVERY_KEYS,
            files=F.count("*"),
            bad_files=F.count("problem"),
            lines=F.sum("lines"),
            last_landed_at=F.max("landed_at"),
        )
        latest_delivered_at = F.max("delivered_at").over(
            Window.partitionBy("sender", "statement_month")
        )
        status = (
            F.when(F.col("delivered_at") < latest_delivered_at, SUPERSEDED)
            .when(F.col("bad_files") > 0, HELD)
            .when(F.col("lines") == 0, EMPTY)
            .otherwise(CURRENT)
        )
        return counts.withColumn("status", status)

    def _commit_parsed(self) -> None:
        scanned = self._parsed.read([self.snapshot.load + 1])
        lines = stage(parse_statement_lines(scanned))
        loaded, rejected = (
            lines.filter(F.col("status") == status) for status in (LOADED, REJECTED)
        )
        records = {
            FILES: _get_file_outcomes(scanned),
            QUARANTINE: rejected.withColumn("corrected", F.lit(0)),
        }
        self.commit(
            union_all([loaded.drop("raw_cells"), _build_placeholder_lines(lines)]),
            records,
        )


def ingest_lender_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new lender workbooks into the statement tables under ``out_dir``, and return every line with its status."""
    store = StatementStore(spark, resolve_output_folder(spark, out_dir))
    store.load(Lake(spark, data_dir).files("lender_files"))
    loaded = (
        store.all_lines()
        .filter("row_no IS NOT NULL")
        .withColumn("status", F.lit(LOADED))
    )
    return union_all(
        conform_to_schema(lines, LINE_SCHEMA)
        for lines in (loaded, store.rejected_lines())
    )


def _get_file_outcomes(scanned: DataFrame) -> DataFrame:
    tables = {
        sender: F.lit(sorted({layout.table for layout in layouts}))
        for sender, layouts in LAYOUTS.items()
    }
    file_keys = ["file_name", "landed_at"]
    # max() over strings uses a sort-based aggregation, so pre-aggregate the rows first.
    counts = summarize(
        scanned, [*file_keys, "status", "problem"], lines=F.count_if(is_data_row())
    )
    outcomes = summarize(
        counts,
        file_keys,
        status=F.max("status"),
        problem=F.max("problem"),
        lines=F.sum("lines"),
    )
    return with_name_parts(outcomes).withColumn("tables", decode("sender", tables))


def _build_placeholder_lines(lines: DataFrame) -> DataFrame:
    """Build a blank line without a row number for each fully rejected delivery, so it still supersedes older ones."""
    lineage = {name: F.min(name) for name in ("file_name", "landed_at", "sheet")}
    keys = ["table_name", "telco", "statement_month", "delivered_at"]
    return summarize(
        lines, keys, all_rejected=F.every(F.col("status") == REJECTED), **lineage
    ).filter("all_rejected")
