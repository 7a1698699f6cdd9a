"""Tables hash-bucketed by key, so that lookups avoid a shuffle or a full table scan."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadtally.folders import Folder
from leadtally.scratch import create_scratch_folder

ROWS_PER_BUCKET = 250_000


def write_bucketed(rows: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write a Spark bucketed table to ``path``, with one sorted file per bucket. ``key`` must not be skewed."""
    location = Folder(rows.sparkSession, path).qualified_path
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(rows.sparkSession) as name:
        writer.saveAsTable(name, "parquet", "overwrite", path=location)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` from any session, restoring its bucketing metadata."""
    location = (
        Folder(spark, path).qualified_path.replace("\\", "\\\\").replace("'", "\\'")
    )
    layout = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so dropping it leaves the data files in place.
    """
    name = f"leadtally_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedTable:
    """A table written once to shared storage, partitioned by the hash bucket of ``key``."""

    def __init__(
        self, rows: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        spark = rows.sparkSession
        self._bucket = F.pmod(F.hash(key), F.lit(rows.count() // rows_per_bucket + 1))
        bucketed = rows.withColumn("bucket", self._bucket)
        path = create_scratch_folder(spark, "buckets")
        bucketed.hint("rebalance", "bucket").write.mode("append").partitionBy(
            "bucket"
        ).parquet(path)
        self._rows = spark.read.schema(bucketed.schema).parquet(path)

    def around(self, batch: DataFrame) -> DataFrame:
        """Read the buckets that the batch's keys hash to. All other partitions are pruned."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in batch.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(F.col("bucket").isin(bucket_ids)).drop("bucket")
