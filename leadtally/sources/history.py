"""An append-only table that skips existing keys and keeps appends cheap as it grows.

Each append writes a ``load=<n>`` folder. Compaction rewrites recent loads into files sorted by key, then commits by
writing an index of each file's key range. An append reads only the uncompacted loads and the sorted files whose key
range overlaps the incoming rows. Rows are immutable, and only one writer is supported at a time.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadtally.operators.conform import empty_table
from leadtally.operators.joins import flag_present
from leadtally.operators.summaries import summarize
from leadtally.sources.stored import BatchStore

MAX_RECENT_LOADS = 12
ROWS_PER_FILE = 4_000_000


class LoadResult(NamedTuple):
    """The load number and the counts of added and skipped rows for one append."""

    load_no: int
    added: int
    skipped: int


class HistoryTable:
    """A history table stored at ``path``. ``schema`` must include the ``keys`` and a ``load_no`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._loads = BatchStore(spark, path, schema, label="load")
        self._sorted = BatchStore(spark, f"{path}/sorted", schema)
        key_type = empty_table(spark, schema).select(*keys).schema.simpleString()
        index_schema = (
            f"part int, file_name string, rows bigint, low {key_type}, high {key_type}"
        )
        self._indexes = BatchStore(
            spark, f"{path}/index", index_schema, label="through_load"
        )

    def read(self) -> DataFrame:
        """Read all stored rows."""
        index, recent_loads = self._state()
        return self._rows(index, recent_loads)

    def append(self, incoming: DataFrame) -> LoadResult:
        """Append the rows whose key is not already in the table, tagged with the next ``load_no``."""
        index, recent_loads = self._state()
        load_no = max(self._loads.next_number(), self._indexes.next_number())
        existing = self._rows(
            None if index is None else index.filter(self._meets(incoming)), recent_loads
        )

        counts = Observation()
        flagged = flag_present(incoming, existing, self._keys, "_known").observe(
            counts,
            F.count_if(~F.col("_known")).alias("added"),
            F.count_if("_known").alias("skipped"),
        )
        self._loads.write(
            flagged.filter("NOT _known").withColumn("load_no", F.lit(load_no)), load_no
        )
        return LoadResult(load_no, **counts.get)

    def compact(
        self, min_loads: int = MAX_RECENT_LOADS, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Merge recent loads with overlapping or small sorted files once there are at least ``min_loads`` loads.

        This keeps the active file count proportional to the row count without rewriting the other files. Obsolete data
        written by this instance is deleted; for other obsolete data, see :meth:`expired`.
        """
        index, recent_loads = self._state()
        if len(recent_loads) < max(min_loads, 1):
            return
        index = self._indexes.read([]) if index is None else index
        needs_rewrite = self._meets(self._loads.read(recent_loads)) | (
            F.col("rows") < rows_per_file / 2
        )
        rows = self._rows(index.filter(needs_rewrite), recent_loads)
        part = self._sorted.next_number()
        sort_cols = dict.fromkeys([*self._keys, *rows.columns])
        n_files = max(ceil(rows.count() / rows_per_file), 1)
        self._sorted.write(
            rows.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(
                *sort_cols
            ),
            part,
        )

        key = F.struct(*self._keys)
        compacted = self._sorted.read([part])
        file_stats = summarize(
            compacted,
            ["_metadata.file_name"],
            rows=F.count("*"),
            low=F.min(key),
            high=F.max(key),
        )
        new_index = index.filter(~needs_rewrite).unionByName(
            file_stats.withColumn("part", F.lit(part))
        )
        self._indexes.write(new_index.hint("rebalance"), recent_loads[-1])
        for store, batch_nos in self._unused():
            store.discard(batch_nos)

    def expired(self) -> list[str]:
        """List folders from earlier runs superseded by compaction. They are safe to delete once they have no readers."""
        return [
            store.path(batch_no)
            for store, batch_nos in self._unused()
            for batch_no in batch_nos
        ]

    def _state(self) -> tuple[DataFrame | None, list[int]]:
        """Return the latest index, if any, and the numbers of the loads committed after it."""
        last_compacted_load = self._indexes.last_finished()
        if last_compacted_load is None:
            return None, self._loads.finished()
        return self._indexes.read([last_compacted_load]), self._loads.finished(
            after=last_compacted_load
        )

    def _rows(self, index: DataFrame | None, loads: list[int]) -> DataFrame:
        index_entries = (
            [] if index is None else index.select("part", "file_name").collect()
        )
        files = [f"{self._sorted.path(part)}/{name}" for part, name in index_entries]
        recent_rows = self._loads.read(loads)
        return (
            recent_rows.unionByName(
                self._spark.read.schema(self._schema).parquet(*files)
            )
            if files
            else recent_rows
        )

    def _meets(self, rows: DataFrame) -> Column:
        """Return a predicate that selects indexed files whose key range overlaps that of ``rows``."""
        min_key, max_key = (
            rows.select(agg_fn(F.struct(*self._keys))).scalar()
            for agg_fn in (F.min, F.max)
        )
        return ((F.col("high") >= min_key) & (F.col("low") <= max_key)).eqNullSafe(True)

    def _unused(self) -> list[tuple[BatchStore, list[int]]]:
        index, recent_loads = self._state()
        parts = (
            []
            if index is None
            else [part for (part,) in index.select("part").distinct().collect()]
        )
        in_use = (
            (self._loads, recent_loads),
            (self._sorted, parts),
            (self._indexes, [self._indexes.last_finished()]),
        )
        return [
            (store, sorted(set(store.finished()) - set(batch_nos)))
            for store, batch_nos in in_use
        ]
