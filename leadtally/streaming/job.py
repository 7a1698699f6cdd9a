"""Stream readers and the base class shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadtally.session import unless_configured
from leadtally.sources.schemas import SCHEMAS
from leadtally.sources.workbooks import BINARY_FILE_SCHEMA, to_landed_files

# By default Spark skips files a week older than the newest it has seen. Late-arriving files must never be skipped.
_LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}

# State is unbounded without a watermark, so keep it in RocksDB, off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files in a folder using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, **_LATE_FILE_OPTIONS
    )
    return reader.parquet(folder)


def read_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream files of any format from a folder as ``file_name``, ``landed_at`` and ``file_bytes``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return to_landed_files(
        reader.options(maxFilesPerTrigger=files_per_batch, **_LATE_FILE_OPTIONS).load(
            folder
        )
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that maintain output tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with unless_configured(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
