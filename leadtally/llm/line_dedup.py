"""Cross-document line deduplication, backed by an index that supports inserting and deleting documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; the index stores 128-bit digests of the
keys. Exact tables record which documents contain a key, its reference count, and its owner (the smallest document id).
One cuckoo filter per shard acts as a prefilter and contains the keys that occur in at least two documents. Most lines
are unique and are ruled out by the filter; the rest are checked against the exact table to remove false positives.

When their measured size allows, the filters are broadcast to avoid shuffling unique lines, and the line numbers to
drop are broadcast to avoid shuffling text. Each falls back to a shuffle join when it is too large.
"""

from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.llm.batches import chunked_udf
from leadtally.llm.cuckoo import CuckooFilter, might_contain
from leadtally.llm.frames import let, row_key, broadcast_lists_if_small, stage_keys
from leadtally.operators.joins import anti_join, lookup, semi_join
from leadtally.scratch import stage

MIN_CHARS = 10
MIN_SHARDS = 512
DOCS_PER_SHARD = 5_000
MAX_LAYERS = 8

_TABLE_SCHEMAS = {
    "holdings": "key binary, doc_id bigint",
    "counts": "key binary, refs bigint, owner bigint",
    "filters": "shard bigint, slots array<smallint>",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable version of the index. Updates return a new version and leave this one usable.

    Documents are identified by ``doc_id``: rows with the same id count as one document, and rows with a null id are
    neither indexed nor modified. A hot key, such as a line in a third of the corpus, is pre-aggregated in each task
    before the shuffle by key. It still skews the joins in :meth:`deduplicate`, where adaptive query execution splits
    it across tasks.

    An update writes only the affected shards, as a layer over the stored ones. After :data:`MAX_LAYERS` layers the
    whole index is compacted, which bounds the size of the query plan.
    """

    holdings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    layers: int = 1

    @classmethod
    def empty(
        cls, spark: SparkSession, shards: int = MIN_SHARDS, min_chars: int = MIN_CHARS
    ) -> "LineIndex":
        """Create an empty index. Lines with keys shorter than ``min_chars`` code points are never dropped."""
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, shards=shards, min_chars=min_chars, layers=0)

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = MIN_CHARS) -> "LineIndex":
        """Build an index from ``docs``, scaling the shard count with the number of documents."""
        shards = max(MIN_SHARDS, docs.count() // DOCS_PER_SHARD)
        return cls.empty(docs.sparkSession, shards, min_chars).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load a version written by :meth:`save`."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **spark.read.json(f"{folder}/settings").first().asDict())

    def save(self, folder: str) -> None:
        """Write this version to a new folder. Settings are written last, so a partial save cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = [
            F.lit(self.shards).alias("shards"),
            F.lit(self.min_chars).alias("min_chars"),
        ]
        self.counts.sparkSession.range(1).select(settings).write.json(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index the lines of ``docs``. Inserts are idempotent; to replace a document, delete it first."""
        incoming = docs.filter("doc_id IS NOT NULL").select(
            F.explode(self._keys("text")).alias("key"), "doc_id"
        )
        added = stage(
            anti_join(
                incoming.filter("key IS NOT NULL").distinct(),
                self.holdings,
                ["key", "doc_id"],
            )
        )
        added_counts = _count_line_references(added)
        partial_counts = semi_join(self.counts, added_counts, ["key"]).unionByName(
            added_counts
        )
        totals = partial_counts.groupBy("key").agg(
            F.sum("refs").alias("refs"), F.min("owner").alias("owner")
        )
        return self._next_version(self.holdings.unionByName(added), added, totals)

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove documents as if never inserted, reassigning each line they own to the smallest remaining id."""
        removed = stage(semi_join(self.holdings, doc_ids, ["doc_id"]))
        remaining = lookup(
            self.holdings,
            stage_keys(removed.select("doc_id").distinct()),
            ["doc_id"],
            "left_anti",
        )
        return self._next_version(
            remaining,
            removed,
            _count_line_references(semi_join(remaining, removed, ["key"])),
        )

    def deduplicate(self, docs: DataFrame, record: bool = True) -> DataFrame:
        """Remove from each ``text`` every line whose key is shared and owned by another document.

        With ``record``, adds or replaces ``n_lines`` (the original line count) and ``dropped`` (the removed lines with
        their zero-based line numbers). All other columns are preserved. A null or empty text counts as one empty line
        and is left unchanged.
        """
        keys = F.posexplode(self._keys("text")).alias("line_no", "key")
        lines = docs.select(row_key(docs, "text").alias("row"), keys)
        sharded_lines = lines.filter("key IS NOT NULL").withColumn(
            "shard", self._shard()
        )
        filters = broadcast_lists_if_small(self.filters, "slots", item_bytes=2)
        candidates = sharded_lines.join(filters, "shard").filter(
            might_contain(F.col("slots"), F.xxhash64("key"))
        )
        shared = lookup(
            candidates.select("row", "line_no", "key"),
            self.counts.filter("refs > 1"),
            ["key"],
            "inner",
        )
        duplicates = (
            shared.filter("row.doc_id != owner")
            .groupBy("row")
            .agg(F.collect_set("line_no").alias("line_nos"))
        )
        lines_to_drop = broadcast_lists_if_small(
            stage(duplicates), "line_nos", item_bytes=4
        )

        joined = docs.join(
            lines_to_drop, row_key(docs, "text") == lines_to_drop["row"], "left"
        )
        dedup_result = _separate_dropped_lines(
            docs["text"], F.coalesce(lines_to_drop["line_nos"], F.array())
        )
        with_result = joined.select(
            F.struct(docs["*"]).alias("doc"), dedup_result.alias("outcome")
        )
        doc = F.col("doc")
        for name in ("text", "n_lines", "dropped") if record else ("text",):
            doc = doc.withField(name, F.col("outcome")[name])
        return with_result.select(doc.alias("doc")).select("doc.*")

    def _keys(self, text: str) -> Column:
        return chunked_udf(
            partial(_line_keys, min_chars=self.min_chars), "array<binary>"
        )(text)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(F.lit("shard"), "key"), F.lit(self.shards))

    def _next_version(
        self, holdings: DataFrame, changed_keys: DataFrame, new_counts: DataFrame
    ) -> "LineIndex":
        """Build the next version from ``holdings``, replacing the counts of ``changed_keys`` with ``new_counts``."""
        if not 0 < self.layers < MAX_LAYERS:
            compacted = stage(holdings) if self.layers else holdings
            return replace(
                self._rewritten(changed_keys, new_counts), holdings=compacted, layers=1
            )
        shards = stage_keys(
            changed_keys.select(self._shard().alias("chosen")).distinct()
        )
        new = self._part(shards, "left_semi")._rewritten(changed_keys, new_counts)
        old = self._part(shards, "left_anti")
        counts = old.counts.unionByName(new.counts)
        filters = old.filters.unionByName(new.filters)
        return replace(
            self,
            holdings=holdings,
            counts=counts,
            filters=filters,
            layers=self.layers + 1,
        )

    def _part(self, shards: DataFrame, how: str) -> "LineIndex":
        """Select the counts and filters inside (semi join) or outside (anti join) the ``chosen`` shards."""
        counts = self.counts.join(shards, self._shard() == F.col("chosen"), how)
        return replace(
            self,
            counts=counts,
            filters=self.filters.join(shards, F.col("shard") == F.col("chosen"), how),
        )

    def _rewritten(self, changed_keys: DataFrame, new_counts: DataFrame) -> "LineIndex":
        """Replace the counts of ``changed_keys``, and update the filters of shards whose shared keys changed."""
        counts = stage(
            anti_join(self.counts, changed_keys, ["key"]).unionByName(new_counts)
        )
        before = self.counts.filter("refs > 1").select(
            "key", F.lit(True).alias("was_shared")
        )
        after = counts.filter("refs > 1").select("key", F.lit(True).alias("is_shared"))
        keys = before.join(after, "key", "full").fillna(False)
        sharded = keys.select(
            self._shard().alias("shard"),
            F.xxhash64("key").alias("hash"),
            "was_shared",
            "is_shared",
        )
        cogrouped = sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated_filters = stage(
            cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return replace(self, counts=counts, filters=updated_filters)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Undo :meth:`LineIndex.deduplicate`: reinsert the ``dropped`` lines and remove the two added columns.

    Each row is restored independently, regardless of length. Null and empty texts are unchanged, and empty input
    produces empty output.
    """
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "dropped.line_no"
    )
    retained = F.zip_with(retained_line_nos, F.split("text", "\n"), _line_struct)
    lines = F.sort_array(
        F.concat(
            F.filter(retained, lambda line: line["line_no"].isNotNull()), "dropped"
        )
    )
    text = F.when(F.col("text").isNotNull(), F.array_join(lines["line"], "\n"))
    return deduplicated.withColumn("text", text).drop("n_lines", "dropped")


def _line_struct(line_no: Column, line: Column) -> Column:
    return F.struct(line_no.alias("line_no"), line.alias("line"))


def _separate_dropped_lines(text: Column, line_nos: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_nos),
            lambda i: lines[i],
        )
        return F.struct(
            F.when(text.isNotNull(), F.array_join(retained, "\n")).alias("text"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.transform(
                F.sort_array(line_nos), lambda i: _line_struct(i, lines[i])
            ).alias("dropped"),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), build_result)


def _count_line_references(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("key").agg(
        F.count("*").alias("refs"), F.min("doc_id").alias("owner")
    )


def _line_keys(texts: pa.Array, min_chars: int) -> pa.Array:
    """Return the digests of each text's line keys, with null for keys shorter than ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.values)
    digests = [
        blake2b(key, digest_size=16).digest()
        for key in keys.cast(pa.binary()).to_pylist()
    ]
    too_short = np.asarray(pc.utf8_length(keys)) < min_chars
    return pa.ListArray.from_arrays(
        lines.offsets, pa.array(digests, pa.binary(), mask=too_short)
    )


def _update_filter(
    shard: tuple[pa.Scalar, ...], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply a shard's changes to its cuckoo filter, rebuilding it from the exact keys on overflow."""
    hashes, was_shared, is_shared = (
        keys[name].to_numpy() for name in ("hash", "was_shared", "is_shared")
    )
    cuckoo = (
        CuckooFilter(stored["slots"][0].as_py())
        if stored.num_rows
        else CuckooFilter.holding([])
    )
    for key_hash in hashes[was_shared & ~is_shared].tolist():
        cuckoo.remove(key_hash)
    if not all(map(cuckoo.add, sorted(hashes[is_shared & ~was_shared].tolist()))):
        cuckoo = CuckooFilter.holding(sorted(hashes[is_shared].tolist()))
    return pa.table(
        {"shard": [shard[0]], "slots": pa.array([cuckoo.slots], pa.list_(pa.int16()))}
    )
