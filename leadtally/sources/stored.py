"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to its own numbered directory and is committed only once Spark writes the success marker.
Partial batches are invisible to readers and are overwritten on retry; committed batches are immutable.
Each table supports a single writer at a time.
"""

from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadtally.errors import InputError
from leadtally.folders import Folder
from leadtally.operators.conform import empty_table, conform_to_schema

# Keyed tables up to this size are always rewritten in full. Larger ones are compacted once their pending changes
# reach this fraction of the snapshot size.
ALWAYS_REWRITE_BYTES = 64 * 1024 * 1024
COMPACTION_THRESHOLD = 0.25


def is_replay(batch_id: int, last_committed_id: int | None) -> bool:
    """Return whether a stream is replaying the last committed batch, as happens after a restart.

    An older batch ID means the stream has lost its checkpoint. This raises, as skipping it would silently drop rows.
    """
    if last_committed_id is not None and batch_id < last_committed_id:
        raise InputError(
            f"batch {batch_id} follows batch {last_committed_id}: this checkpoint does not belong to this table"
        )
    return batch_id == last_committed_id


class BatchStore:
    """Stores a table's batches in ``<path>/<label>=<batch_id>`` partition directories."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, label: str = "batch"
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._label = label
        self._own: dict[int, Folder] = {}

    def finished(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        return [
            batch_id
            for batch_id in self._started()
            if batch_id > after and self.has(batch_id)
        ]

    def last_finished(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if there is none."""
        return next(filter(self.has, reversed(self._started())), None)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return Folder(self._folder.spark, self.path(batch_id)).is_complete()

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            Folder(self._folder.spark, self.path(batch_id)).size()
            for batch_id in batch_ids
        )

    def next_number(self) -> int:
        """Return the ID following the latest committed batch, starting at 1."""
        return (self.last_finished() or 0) + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a new batch."""
        if self.has(batch_id):
            raise FileExistsError(self.path(batch_id))
        if not (folder := Folder(self._folder.spark, self.path(batch_id))).exists():
            folder.create()
            self._own[batch_id] = folder

        # Some clusters disable the success marker, but it is required to identify committed batches.
        writer = conform_to_schema(rows, self._schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self.path(batch_id))
        if not self.has(batch_id):
            raise OSError(
                f"the output committer did not mark {self.path(batch_id)} as complete"
            )

    def discard(self, batch_ids: Container[int]) -> None:
        """Delete the given batches if this instance created them. Batches from other runs are preserved."""
        for batch_id in [batch_id for batch_id in self._own if batch_id in batch_ids]:
            self._own.pop(batch_id).discard()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        spark = self._folder.spark
        paths = [
            self.path(batch_id)
            for batch_id in (self.finished() if batch_ids is None else batch_ids)
        ]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_table(spark, self._schema)
        )

    def path(self, batch_id: int) -> str:
        """Return the batch's directory path."""
        return f"{self._folder.path}/{self._label}={batch_id}"

    def _started(self) -> list[int]:
        return sorted(map(int, self._folder.partitions(self._label)))


class UpsertTable:
    """A keyed table that upserts batches using ``combine``.

    ``combine`` reduces rows in the table's schema to one per key and must give the same result however they were batched.
    A merge normally writes a full snapshot. For large tables, that would cost far more than writing the batch, so only
    the batch's reduced rows are stored. These changes are merged with the latest snapshot on read until they reach the
    compaction threshold. Each run retains the previous snapshot for readers and deletes any older batches it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._changes = BatchStore(spark, f"{path}/changes", schema)
        self._snapshots = BatchStore(spark, f"{path}/snapshots", schema)
        self._combine = combine

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert a batch and return whether it was new. Streaming callers pass ``batch_id`` so replays are skipped."""
        snapshot_ids, pending_ids = self._current_batches()
        last_committed_id = max([*snapshot_ids, *pending_ids], default=None)
        if batch_id is None:
            batch_id = (last_committed_id or 0) + 1
        if is_replay(batch_id, last_committed_id):
            return False

        snapshot_bytes = self._snapshots.size(snapshot_ids)
        if (
            snapshot_bytes <= ALWAYS_REWRITE_BYTES
            or self._changes.size(pending_ids) >= COMPACTION_THRESHOLD * snapshot_bytes
        ):
            self._snapshots.write(
                self._combine(
                    self._stored_rows(snapshot_ids, pending_ids).unionByName(rows)
                ),
                batch_id,
            )
            for store in (self._snapshots, self._changes):
                store.discard(range(max(snapshot_ids, default=0)))
        else:
            self._changes.write(self._combine(rows), batch_id)
        return True

    def read(self) -> DataFrame:
        """Read the table as of the latest committed merge, with one row per key."""
        snapshot_ids, pending_ids = self._current_batches()
        return (
            self._combine(self._stored_rows(snapshot_ids, pending_ids))
            if pending_ids
            else self._snapshots.read(snapshot_ids)
        )

    def _stored_rows(
        self, snapshot_ids: list[int], pending_ids: list[int]
    ) -> DataFrame:
        return self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(pending_ids)
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        snapshot_id = self._snapshots.last_finished()
        return (
            ([], self._changes.finished())
            if snapshot_id is None
            else ([snapshot_id], self._changes.finished(snapshot_id))
        )
