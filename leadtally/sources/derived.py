"""Tables materialized from a large source table and refreshed incrementally from its new files.

A derived table is stored under ``<lake>/derived/<name>`` as Spark bucketed tables sorted by key, so joins on the key do
not shuffle it. Each refresh writes a batch of rows, then commits it by writing a manifest of all processed source
files. Results do not depend on freshness: readers derive rows from unprocessed files on the fly, and fall back to the
source if a processed file has been modified or deleted.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.operators.bloom import filter_by_keys
from leadtally.operators.conform import empty_table, conform_to_schema, union_all
from leadtally.sources.bucketed import read_bucketed, write_bucketed
from leadtally.sources.lake import Lake
from leadtally.sources.schemas import SCHEMAS
from leadtally.sources.stored import BatchStore

log = logging.getLogger(__name__)

SOURCE_BYTES_PER_BUCKET = 256 << 20
MIN_BUCKETS = 8
MAX_BATCHES = 8

FILE_KEY_COLUMNS = ["file_path", "file_size", "file_modification_time"]
COVERAGE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, part int, buckets int"


@dataclass(frozen=True)
class Derivation:
    """Defines how the table ``name`` is derived from the input table ``source``.

    ``derive`` is a row-wise transformation. ``reduce`` drops redundant derived rows and must leave no hot values of
    ``key``. It runs per batch, so readers must still deduplicate across batches.
    """

    name: str
    source: str
    key: str
    derive: Callable[[DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df.distinct()


class _Coverage(NamedTuple):
    """The valid batches, their bucket count, and the unprocessed source files."""

    batches: list[int]
    buckets: int
    new_files: list[str]


class DerivedTable:
    """A derived table stored under the lake's folder or under ``home``. It can be read before it is materialized."""

    def __init__(
        self, derivation: Derivation, lake: Lake, home: str | None = None
    ) -> None:
        self._derivation = derivation
        self._lake, self._home = lake, home
        self._folder = f"{home or lake.folder}/derived/{derivation.name}"
        self._covered = BatchStore(
            lake.spark, f"{self._folder}/covered", COVERAGE_SCHEMA
        )

    @property
    def is_usable(self) -> bool:
        """Whether the table is materialized and none of its processed source files has changed."""
        return self._stored is not None

    @property
    def is_current(self) -> bool:
        """Whether the table is up to date, in which case :meth:`rows` preserves bucketing."""
        return self.is_usable and not self._coverage.new_files

    def rows(self) -> DataFrame:
        """Return the derived rows for the entire source, including unprocessed files."""
        if self.is_current:
            return self._stored
        new_rows = self._derivation.derive(self._uncovered())
        return new_rows if self._stored is None else self._stored.unionByName(new_rows)

    def rows_for(self, lookup_keys: DataFrame, column: str) -> DataFrame:
        """Semi-join :meth:`rows` with ``lookup_keys`` on ``column``, which must be passed through from the source."""
        dfs = []
        if self._stored is not None and column == self._derivation.key:
            dfs.append(
                self._stored.join(
                    lookup_keys.select(column).distinct(), column, "left_semi"
                )
            )
        elif self._stored is not None:
            dfs.append(filter_by_keys(self._stored, lookup_keys, [column]))
        if not self.is_current:
            dfs.append(
                filter_by_keys(
                    self._uncovered(), lookup_keys, [column], self._derivation.derive
                )
            )
        return union_all(dfs)

    def refreshed(self) -> "DerivedTable":
        """Write a new batch from the unprocessed source files and return the refreshed table.

        If there are too many batches, or the source has outgrown the bucket count, existing rows are compacted into
        the new batch without being recomputed.
        """
        batches, n_buckets, new_files = self._coverage
        if not new_files:
            return self
        source_bytes = self._files.agg(F.sum("file_size")).first()[0]
        target_buckets = max(ceil(source_bytes / SOURCE_BYTES_PER_BUCKET), MIN_BUCKETS)
        if 0 < len(batches) < MAX_BATCHES and target_buckets < 2 * n_buckets:
            rows = self._derivation.derive(self._uncovered())
            manifest = self._last_covered
        else:
            rows = self.rows()
            manifest = self._covered.read([])
            n_buckets = target_buckets

        batch_no = self._covered.next_number()
        key = self._derivation.key
        write_bucketed(
            self._derivation.reduce(rows), self._batch_path(batch_no), key, n_buckets
        )
        batch_cols = {"part": F.lit(batch_no), "buckets": F.lit(n_buckets)}
        self._covered.write(
            manifest.unionByName(
                self._files.join(manifest, FILE_KEY_COLUMNS, "left_anti").withColumns(
                    batch_cols
                )
            ),
            batch_no,
        )
        log.info(
            "%s: %d source files derived into batch %d",
            self._derivation.name,
            len(new_files),
            batch_no,
        )
        return DerivedTable(self._derivation, self._lake, self._home)

    @cached_property
    def _source(self) -> DataFrame:
        return self._lake.scan(self._derivation.source)

    @cached_property
    def _files(self) -> DataFrame:
        """Source file metadata, listed without opening the files. Must match the files that :attr:`_source` reads."""
        reader = self._lake.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(self._lake.path(self._derivation.source))
        if set(listing.inputFiles()) != set(self._source.inputFiles()):
            raise OSError(
                f"the files of {self._derivation.source} changed while they were listed; run again"
            )
        return listing.select(*(f"_metadata.{name}" for name in FILE_KEY_COLUMNS))

    @cached_property
    def _last_covered(self) -> DataFrame:
        return self._covered.read(self._covered.finished()[-1:])

    @cached_property
    def _coverage(self) -> _Coverage:
        """Compare the source files with the manifest. Holds one entry per file on the driver, as scan planning does."""
        files = (
            self._files.withColumn("present", F.lit(True))
            .join(self._last_covered, FILE_KEY_COLUMNS, "full")
            .collect()
        )
        if not all(file.present for file in files):
            log.warning(
                "%s is out of use until it is refreshed: source files have changed",
                self._derivation.name,
            )
            return _Coverage([], 0, [file.file_path for file in files if file.present])
        buckets_by_batch = {file.part: file.buckets for file in files if file.part}
        new_files = [file.file_path for file in files if not file.part]
        return _Coverage(
            sorted(buckets_by_batch),
            max(buckets_by_batch.values(), default=0),
            new_files,
        )

    @cached_property
    def _stored(self) -> DataFrame | None:
        if self._covered.last_finished() is None or not self._coverage.batches:
            return None
        spark = self._lake.spark
        key = self._derivation.key
        n_buckets = self._coverage.buckets
        schema = self._derivation.derive(
            empty_table(spark, SCHEMAS[self._derivation.source])
        ).schema

        # Use a glob to get a single scan. Spark 4.1 incorrectly treats a union of bucketed scans as co-partitioned.
        batch_glob = "{" + ",".join(map(str, self._coverage.batches)) + "}"
        return read_bucketed(
            spark, self._batch_path(batch_glob), schema, key, n_buckets
        )

    def _uncovered(self) -> DataFrame:
        """Read the unprocessed source files. Spark prunes by path at planning time, so other files are not opened."""
        rows = self._source
        if self._stored is not None:
            rows = rows.filter(
                F.col("_metadata.file_path").isin(self._coverage.new_files)
            )
        return conform_to_schema(rows, SCHEMAS[self._derivation.source])

    def _batch_path(self, batch_no: int | str) -> str:
        return f"{self._folder}/rows/batch={batch_no}"
