"""Atomic multi-table loads, committed through a manifest.

A load writes one segment per table to ``<table>.parquet/load=<n>``, followed by a manifest listing all current
segments. Readers open only the segments in the latest complete manifest, so an interrupted load is never partially
visible and a running reader is isolated from later loads. Only one writer at a time is supported.

Compaction is committed as another load, whose manifest replaces the source segments with the compacted ones. The source
segments are retained for readers of earlier snapshots.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import InputError, reconcile
from leadtally.functions.dates import format_month
from leadtally.operators.conform import empty_table, conform_to_schema
from leadtally.session import run_concurrently
from leadtally.sources.schemas import LOADED_SCHEMAS, STATEMENT_TABLES
from leadtally.sources.stored import BatchStore

MANIFEST_SCHEMA = "table_name string, load int, rows bigint, months array<string>"

# Compaction skips segments with at least this many rows, which bounds write amplification.
FULL_SEGMENT_ROWS = 20_000_000


class LoadSegment(NamedTuple):
    """Manifest entry for the rows one load added to one table. ``months`` lists a statement segment's partitions."""

    table_name: str
    load: int
    rows: int
    months: list[str]


@dataclass(frozen=True)
class Snapshot:
    """The ingested tables in ``folder`` as of ``load``. Load numbers start at 1."""

    spark: SparkSession
    folder: str
    load: int = 0
    shares: Sequence[LoadSegment] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, load: int | None = None
    ) -> "Snapshot":
        """Return the snapshot as of ``load``, which defaults to the latest committed load."""
        manifests = _open_manifests(spark, folder)
        if load is None and (load := manifests.last_finished()) is None:
            return cls(spark, folder)
        if not manifests.has(load):
            raise InputError(f"{folder} has no committed load {load}")
        return cls(
            spark,
            folder,
            load,
            [LoadSegment(*row) for row in manifests.read([load]).collect()],
        )

    def read(self, table: str, months: Sequence[str] | None = None) -> DataFrame:
        """Read a table. For a statement table, ``months`` prunes the other partitions before file listing."""
        segments = [
            segment
            for segment in self.shares
            if segment.table_name == table and segment.rows
        ]
        if months is None:
            paths = [self._path(table, segment.load) for segment in segments]
        else:
            partitions = (
                (segment.load, month)
                for segment in segments
                for month in segment.months
                if month in months
            )
            paths = [
                f"{self._path(table, load)}/statement_month={month}-01"
                for load, month in partitions
            ]

        schema = LOADED_SCHEMAS[table]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}.parquet"
        )
        return (
            conform_to_schema(reader.parquet(*paths), schema)
            if paths
            else empty_table(self.spark, schema)
        )

    def count(self, table: str) -> int:
        """Return a table's row count from the manifest, without scanning the data."""
        return sum(
            segment.rows for segment in self.shares if segment.table_name == table
        )

    def commit(self, additions: Mapping[str, DataFrame]) -> None:
        """Append rows to the given tables as the next load, overwriting partial output from an interrupted attempt."""
        self._list([*self.shares, *self._write_all(additions)])

    def compact(self, full_rows: int = FULL_SEGMENT_ROWS) -> None:
        """Compact each table's segments below ``full_rows`` rows as the next load. No-op unless a table has several."""
        candidates = replace(
            self, shares=[seg for seg in self.shares if 0 < seg.rows < full_rows]
        )
        tables = [
            table
            for table, count in Counter(
                seg.table_name for seg in candidates.shares
            ).items()
            if count > 1
        ]
        if not tables:
            return
        merged = self._write_all({table: candidates.read(table) for table in tables})
        reconcile(
            "rows of the merged shares",
            [candidates.count(table) for table in tables],
            [seg.rows for seg in merged],
        )
        self._list(
            [
                *(
                    seg
                    for seg in self.shares
                    if seg.table_name not in tables or seg.rows >= full_rows
                ),
                *merged,
            ]
        )

    def _write_all(self, tables: Mapping[str, DataFrame]) -> list[LoadSegment]:
        if _open_manifests(self.spark, self.folder).has(self.load + 1):
            raise InputError(
                f"another writer has committed load {self.load + 1} to {self.folder}; run again"
            )
        return run_concurrently(
            self.spark, (partial(self._write, *table) for table in tables.items())
        )

    def _list(self, segments: Sequence[LoadSegment]) -> None:
        manifest_df = self.spark.createDataFrame(
            pa.Table.from_pylist([seg._asdict() for seg in segments]), MANIFEST_SCHEMA
        )
        _open_manifests(self.spark, self.folder).write(
            manifest_df.coalesce(1), self.load + 1
        )

    def _write(self, table: str, df: DataFrame) -> LoadSegment:
        partition_cols = ["statement_month"] if table in STATEMENT_TABLES else []
        metrics = [
            F.count("*").alias("rows"),
            *(
                F.collect_set(format_month(name)).alias("months")
                for name in partition_cols
            ),
        ]
        observation = Observation()
        output_df = (
            conform_to_schema(df, LOADED_SCHEMAS[table])
            .hint("rebalance", *partition_cols)
            .observe(observation, *metrics)
        )
        writer = (
            output_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_cols)
        )
        writer.parquet(self._path(table, self.load + 1))
        return LoadSegment(
            table,
            self.load + 1,
            observation.get["rows"],
            sorted(observation.get.get("months", [])),
        )

    def _path(self, table: str, load: int) -> str:
        return f"{self.folder}/{table}.parquet/load={load}"


def _open_manifests(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, f"{folder}/intake/manifest", MANIFEST_SCHEMA, label="load")
