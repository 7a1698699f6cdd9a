"""Stateful lookup of a stream's keys in a large static table, without scanning the table in every micro-batch.

A stream-static join would scan the table for each batch, and hash bucketing helps only while a batch has fewer keys
than there are buckets. Instead, the table's ids are streamed into the same aggregation as the events. Each batch then
costs one state store lookup per key, and a hot key's events are partially aggregated before the shuffle.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.operators.conform import union_all
from leadtally.operators.dedup import keep_last_by_key
from leadtally.operators.joins import lookup, semi_join
from leadtally.operators.summaries import summarize
from leadtally.sources.bucketed import BucketedTable
from leadtally.sources.stored import BatchStore

# A key with more ids than this is oversized: the state holds only a marker, and its ids are joined from files.
MAX_IDS_IN_STATE = 100


class IdIndex:
    """Maps each ``key`` of a table to its ``id_column`` values, for use in a single stream. Null keys never match.

    Each run writes the keys whose ids have changed as a new version (``edition``) under ``folder``, and the stream
    ingests only those changes. A key deleted from the table keeps the ids already in the state store.
    """

    def __init__(self, table: DataFrame, key: str, id_column: str, folder: str) -> None:
        self._pairs = table.select(key, id_column).dropna()
        self._key = key
        self._id = id_column
        self._folder = folder
        (_, key_type), (_, id_type) = self._pairs.dtypes
        self._schema = (
            f"{key} {key_type}, ids array<{id_type}>, digest bigint, edition int"
        )

    def follow(self, events: DataFrame, **aggregations: Column) -> DataFrame:
        """Emit running ``aggregations`` for each key that has both events and ids, whenever either is updated.

        The aggregations must ignore nulls. Run the stream in update mode and pass its micro-batches to :meth:`per_id`.
        """
        keyed_events = events.filter(F.isnotnull(self._key)).withColumn(
            "seen", F.lit(True)
        )
        index_aggs = {"seen": F.bool_or("seen"), "ids": F.max_by("ids", "edition")}
        state_df = summarize(
            union_all([keyed_events, self._editions]),
            [self._key],
            **index_aggs,
            **aggregations,
        )
        return state_df.filter("seen AND ids IS NOT NULL").drop("seen")

    def per_id(self, batch_df: DataFrame) -> DataFrame:
        """Explode a materialized micro-batch from :meth:`follow` into one row per key and id."""
        exploded = batch_df.withColumn(self._id, F.explode("ids")).drop("ids")
        oversized = batch_df.filter(F.size("ids") == 0).drop("ids", self._id)
        if oversized.isEmpty():
            return exploded
        return exploded.unionByName(
            lookup(self._crowds.around(oversized), oversized, [self._key], "inner")
        )

    @cached_property
    def _editions(self) -> DataFrame:
        """Write this run's changed keys as a new version and return all versions as a stream."""
        spark = self._pairs.sparkSession
        versions = BatchStore(spark, self._folder, self._schema)
        id_unless_oversized = F.when(F.isnull("crowded"), F.col(self._id))
        current = summarize(
            lookup(self._pairs, self._crowded_keys(), [self._key]),
            [self._key],
            ids=F.sort_array(F.collect_set(id_unless_oversized)),
            digest=F.bit_xor(F.xxhash64(self._id)),
        )
        stored = keep_last_by_key(versions.read(), [self._key], ["edition"]).select(
            *current.columns
        )
        version = versions.next_number()
        versions.write(
            current.join(stored, current.columns, "left_anti").withColumn(
                "edition", F.lit(version)
            ),
            version,
        )
        return spark.readStream.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    @cached_property
    def _crowds(self) -> BucketedTable:
        return BucketedTable(
            semi_join(self._pairs, self._crowded_keys(), [self._key]), self._key
        )

    def _crowded_keys(self) -> DataFrame:
        return summarize(
            self._pairs, [self._key], crowded=F.count("*") > MAX_IDS_IN_STATE
        ).filter("crowded")
