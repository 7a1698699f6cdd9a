"""Access to the input tables in the data lake."""

from collections.abc import Callable, Collection, Iterable
from copy import copy
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import HeldMonthError, InputError
from leadtally.folders import Folder
from leadtally.functions.dates import format_month
from leadtally.operators.conform import conform_to_schema
from leadtally.operators.periods import (
    Months,
    filter_by_months,
    normalize_months,
    resolve_months,
)
from leadtally.scratch import stage
from leadtally.session import run_concurrently
from leadtally.sources.manifest import Snapshot
from leadtally.sources.rule_book import RuleBook
from leadtally.sources.schemas import FILES, SCHEMAS, STATEMENT_TABLES
from leadtally.sources.workbooks import read_landed_files

# Optional partition column of the leads table: the first day of the UTC month in which the lead was sent.
SENT_MONTH = "sent_month"

TableBuilder = Callable[["Lake"], DataFrame]


class Lake:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) using the table's declared schema.

    Statement tables ingested from workbooks are all read from a single ``snapshot``, which defaults to the latest one
    at construction time. A lake without ingested workbooks has no snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, snapshot: Snapshot | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        if snapshot is None and Folder(spark, f"{folder}/intake").exists():
            snapshot = Snapshot.of(spark, folder)
        self.snapshot = snapshot
        self._shared: dict[TableBuilder, Lock] = {}
        self._kept: dict[TableBuilder | str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return (
            self.statements(table)
            if table in STATEMENT_TABLES
            else conform_to_schema(self.scan(table), SCHEMAS[table])
        )

    def scan(self, table: str) -> DataFrame:
        """Read a table as stored, including any partition columns that are not in its declared schema."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        return self._kept.setdefault(table, df) if self._shared else df

    def sharing(self, builders: Iterable[TableBuilder]) -> "Lake":
        """Return a copy of the lake for a multi-job run, in which :meth:`computed` runs each given builder only once.

        Each input is pinned to the files of its first scan, so shared tables stay consistent with all other reads.
        """
        lake = copy(self)
        lake._shared, lake._kept = {builder: Lock() for builder in builders}, {}
        return lake

    def shares(self, builder: TableBuilder) -> bool:
        """Return whether the builder's table is shared across the jobs in this run."""
        return builder in self._shared

    def computed(self, builder: TableBuilder) -> DataFrame:
        """Return the table produced by ``builder``. A shared table is materialized on first access and then reused."""
        if not self.shares(builder):
            return builder(self)
        with self._shared[builder]:
            if builder not in self._kept:
                self._kept[builder] = stage(builder(self))
        return self._kept[builder]

    @cached_property
    def rules(self) -> RuleBook:
        """The rule book, cached on first access."""
        return RuleBook(self["rule_book"])

    def statements(self, table: str, months: Months = None) -> DataFrame:
        """Read lines for billing in ``months`` (default: all). Raises :class:`HeldMonthError` if a month is on hold."""
        self.refuse_held([table], months)
        return self.as_delivered(table, months)

    def as_delivered(self, table: str, months: Months = None) -> DataFrame:
        """Read lines in ``months`` (default: all), ignoring holds. Use for ingestion checks only, never for billing."""
        months = normalize_months(months)
        df = self.snapshot.read(table, months) if self.snapshot else self.scan(table)
        return conform_to_schema(
            filter_by_months(df, "statement_month", months), SCHEMAS[table]
        )

    def statement_months(self, months: Months, *tables: str) -> list[str]:
        """Return the requested months, or all in ``tables``. Raises :class:`HeldMonthError` if a month is on hold."""
        self.refuse_held(tables, months)
        if months is not None:
            return normalize_months(months)
        return resolve_months(None, "statement_month", *map(self.as_delivered, tables))

    @property
    def has_lead_months(self) -> bool:
        """Whether the leads table is partitioned by month."""
        return bool(Folder(self.spark, self.path("leads")).partitions(SENT_MONTH))

    def leads_around(self, start_date: date, end_date: date) -> DataFrame:
        """Read the leads table, pruning any month partitions that fall outside the date range."""
        leads = self.scan("leads")
        if SENT_MONTH in leads.columns:
            leads = leads.filter(
                F.col(SENT_MONTH)
                .cast("date")
                .between(start_date.replace(day=1), end_date)
            )
        return conform_to_schema(leads, SCHEMAS["leads"])

    def files_in_force(self) -> DataFrame:
        """Return the files, valid or not, in the latest delivery per sender and month. Requires a snapshot."""
        files = self.snapshot.read(FILES)
        latest = files.groupBy("sender", "statement_month").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        return files.join(latest, latest.columns, "left_semi")

    def refuse_held(
        self,
        tables: Collection[str],
        months: Months,
        carriers: Collection[str] | None = None,
    ) -> None:
        """Raise if any latest delivery for these tables, months and carriers (default: all) has an invalid file."""
        months = normalize_months(months)
        held_deliveries = {
            f"{hold.sender} {hold.month}"
            for hold in self._holds
            if hold.table_name in tables
            and (months is None or hold.month in months)
            and (carriers is None or hold.telco in carriers)
        }
        if held_deliveries:
            raise HeldMonthError(
                f"held until a sound delivery arrives: {', '.join(sorted(held_deliveries))}; name other months"
            )

    def files(self, table: str) -> DataFrame:
        """Read landed files from the directory ``<folder>/<table>`` if it exists, otherwise from the Parquet table."""
        landing_dir = Folder(self.spark, f"{self.folder}/{table}")
        return (
            read_landed_files(self.spark, landing_dir.path)
            if landing_dir.exists()
            else self[table]
        )

    def tables(self) -> list[str]:
        """List the input tables that exist in the lake."""
        return [
            table for table in SCHEMAS if Folder(self.spark, self.path(table)).exists()
        ]

    def check_schemas(self, tables: Iterable[str]) -> None:
        """Raise :class:`InputError` on a missing table, a missing column or a column type mismatch.

        Spark reads a missing Parquet column as nulls, which would silently result in nothing being billed.
        """
        external_tables = (
            table
            for table in tables
            if not (self.snapshot and table in STATEMENT_TABLES)
        )
        results = run_concurrently(
            self.spark,
            (partial(self._schema_problems, table) for table in external_tables),
        )
        if errors := [error for table_errors in results for error in table_errors]:
            raise InputError("; ".join(errors))

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def _holds(self) -> list[Row]:
        """The active holds. Safe to collect: the count is bounded by the number of sender sheets times months."""
        if not self.snapshot:
            return []
        invalid_files = (
            self.files_in_force()
            .filter("problem IS NOT NULL")
            .withColumn("table_name", F.explode("tables"))
        )
        month = format_month("statement_month").alias("month")
        return (
            invalid_files.select("table_name", "sender", "telco", month)
            .distinct()
            .collect()
        )

    def _schema_problems(self, table: str) -> list[str]:
        try:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        return [
            f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self[table].dtypes
            if actual_types.get(column) != expected_type
        ]
