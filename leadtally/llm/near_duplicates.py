"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. The rest are added to a posting list for every coordinate-value pair in their signature. A document that shares too
   few posting lists cannot reach the match threshold and is pruned, which removes most documents. Documents with too
   many unique shingles to match any other, such as templated pages, are pruned too.
3. Each remaining document is compared with its leader (the most central document in its prefix posting lists) and with
   the other documents assigned to that leader. This links a large cluster of near duplicates in linear time.
4. Documents that still share a prefix posting list with a different group are compared with that group. For a crowded
   group (many blocks of unlinked documents under one leader), each document skips the blocks that contain none of its
   rarest shingles.

Documents are compared in tiles of one or two bounded-size blocks, where :mod:`leadtally.llm.collisions` counts
collisions and verifies them against the full shingle sets. A tile emits one link per document rather than all matching
pairs, and posting lists are never truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.collisions import link_tile
from leadtally.llm.frames import broadcast_keys_if_small, stage_keys
from leadtally.llm.shingles import minhash_sketch, shingle_set
from leadtally.operators.graph import connected_components, relabel
from leadtally.operators.joins import broadcast_if_small, lookup
from leadtally.scratch import stage

# A shingle in at most this many blocks is rare. A document with too few rare shingles is compared with every block.
RARE_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and block sizes for near-duplicate detection.

    ``miss_rate`` bounds the false negative rate: the probability that a pair exactly at ``percent`` similarity has too
    few collisions to be verified. A block holds about ``block_docs`` documents or ``block_shingles`` shingles,
    whichever is reached first; neither affects results.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6
    block_docs: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise InputError(
                f"{self} needs a word per shingle, a percentage, and enough coordinates for it"
            )

    @property
    def min_matches(self) -> int:
        """The match threshold: the most collisions that can be required without exceeding ``miss_rate``."""
        p, n = self.percent / 100, self.coordinates
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by the Jaccard similarity of their shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether the row has
    that id) for each row; other columns are dropped. The similarity threshold is inclusive. Null texts and texts with
    no words are never linked. Neither are rows with a null id, which have no component and are kept. Rows with
    duplicate ids are each grouped by their own text.
    """
    sketch = minhash_sketch("text", similarity.shingle_words, similarity.coordinates)
    with_sketch = docs.select(F.col("doc_id").cast("bigint"), sketch.alias("sketch"))
    sketches = stage(
        with_sketch.select(
            "doc_id", "sketch.*", F.monotonically_increasing_id().alias("row")
        )
    )

    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = stage_keys(_find_duplicate_shingle_sets(linkable))
    members = _find_candidate_documents(
        linkable.join(duplicates, "row", "left_anti"), similarity
    )
    candidates = stage(
        _with_shingle_sets(
            _assign_leader_blocks(members, similarity), members, docs, similarity
        )
    )
    candidates = candidates.join(
        stage_keys(_find_unmatchable_rows(candidates, similarity)), "row", "left_anti"
    )
    local_components = stage(_link_within_leader_blocks(candidates, similarity))
    merged = connected_components(
        _link_across_groups(candidates, local_components, similarity)
    )

    labelled = sketches.select("doc_id", "n_shingles", F.col("row").alias("component"))
    for labels in (
        duplicates,
        broadcast_keys_if_small(local_components.select("row", "component")),
        broadcast_keys_if_small(merged),
    ):
        labelled = relabel(labelled, "component", labels)
    groups = labelled.groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("size")
    )
    component_id = F.coalesce("smallest", "doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id"))
    grouped = lookup(
        labelled, stage_keys(groups.filter("size > 1").drop("size")), ["component"]
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Ties go to the text that sorts first."""
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_summary = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = stage_keys(id_summary.filter("NOT kept OR rows > 1").drop("rows"))
    repeated = docs.join(
        affected_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduped = (
        repeated.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("doc"))
        .select("doc.*")
    )
    return docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    ).unionByName(deduped)


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``row`` that repeats an earlier shingle set to the ``first_row`` with that set."""
    sets = sketches.groupBy("set_digest").agg(
        F.count("*").alias("copies"), F.min("row").alias("first_row")
    )
    duplicates = lookup(
        sketches.select("set_digest", "row"),
        sets.filter("copies > 1"),
        ["set_digest"],
        "inner",
    )
    return duplicates.filter("row != first_row").select("row", "first_row")


def _find_candidate_documents(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents in at least ``min_matches`` shared posting lists, with those ``postings``, shortest first."""
    postings = sketches.select("row", F.explode("signature").alias("posting"))
    lengths = (
        postings.groupBy("posting")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    shared_postings = (
        lookup(postings, lengths, ["posting"], "inner")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("length", "posting"))).alias("lists"))
        .filter(F.size("lists") >= similarity.min_matches)
    )
    centrality = F.aggregate(
        "lists.length", F.lit(0.0), lambda acc, length: acc + F.log(length)
    )
    candidates = shared_postings.select(
        "row", F.col("lists.posting").alias("postings"), centrality.alias("centrality")
    )
    load = F.greatest(
        "n_shingles", F.lit(similarity.block_shingles // similarity.block_docs)
    )
    return stage(
        candidates.join(sketches.drop("signature"), "row").withColumn("load", load)
    )


def _assign_leader_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each document's ``leader``, its block under that leader (``home``), and the number of blocks it ``leads``."""
    postings = members.select("row", "load", "centrality", _prefix_postings(similarity))
    posting_leaders = postings.groupBy("posting").agg(
        F.max(F.struct("centrality", "row")).alias("best")
    )
    leader_candidates = lookup(postings, posting_leaders, ["posting"], "inner").groupBy(
        "row", "load"
    )
    with_leader = stage(leader_candidates.agg(F.max("best")["row"].alias("leader")))
    blocks = with_leader.groupBy("leader").agg(_required_block_count(similarity))
    assignments = lookup(with_leader, blocks, ["leader"]).select(
        "row", "leader", _assign_block("leader").alias("home")
    )
    return members.join(assignments, "row").join(
        blocks.toDF("row", "leads"), "row", "left"
    )


def _with_shingle_sets(
    rows: DataFrame, members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select("doc_id", "text").join(
        broadcast_keys_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    # Wrap the sets in a generator so they are computed once. The join's null-key filter would otherwise recompute them.
    sets = texts.select(
        F.inline(F.array(shingle_set("text", similarity.shingle_words)))
    )
    return rows.join(sets.dropDuplicates(["set_digest"]), "set_digest")


def _find_unmatchable_rows(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows with too many unique shingles to reach the threshold, even if all their other shingles matched."""
    shingles = candidates.select("row", F.explode("shingles").alias("shingle"))
    unique = (
        shingles.groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    counts = (
        unique.groupBy("row")
        .agg(F.count("*").alias("own"))
        .join(candidates.select("row", "n_shingles"), "row")
    )
    return counts.filter(
        100 * F.col("own") > (100 - similarity.percent) * F.col("n_shingles")
    ).select("row")


def _link_within_leader_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document a ``component`` within its ``home`` block. Leaders are replicated to all their blocks."""
    leader_blocks = F.transform(
        F.sequence(F.lit(0), F.col("leads") - 1), lambda block: F.xxhash64("row", block)
    )
    tile = F.explode(
        F.array_union(F.array("home"), F.coalesce(leader_blocks, F.array()))
    )
    tiles = candidates.withColumns(
        {"tile": tile, "component": F.col("row"), "side": F.col("row")}
    )
    linked = _link_tiles(
        tiles, ["tile"], ["row", "load", "leader", "home", "postings"], similarity
    )
    return linked.filter("tile = home").withColumnRenamed("linked_to", "component")


def _link_across_groups(
    candidates: DataFrame, local_components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link the components of documents that share a prefix posting list but neither a component nor a ``home`` block.

    A large component forms its own group and is never compared with itself. Smaller ones stay grouped by leader.
    """
    large_components = local_components.groupBy("component").agg(
        F.sum("load").alias("total")
    )
    large_components = broadcast_if_small(
        large_components.filter(F.col("total") > similarity.block_shingles // 4)
    )
    group = F.when(F.isnull("total"), F.xxhash64(F.lit("leader"), "leader")).otherwise(
        F.xxhash64("component")
    )
    grouped = lookup(local_components, large_components, ["component"]).withColumn(
        "group", group
    )
    block_counts = broadcast_if_small(
        grouped.groupBy("group")
        .agg(_required_block_count(similarity))
        .filter("blocks > 1")
    )
    blocked = (
        lookup(grouped, block_counts, ["group"])
        .fillna({"blocks": 1})
        .withColumn("block", _assign_block("group"))
    )
    blocked = blocked.withColumn("crowded", F.isnull("total") & (F.col("blocks") > 1))

    crowded_docs = candidates.join(
        stage_keys(blocked.filter("crowded").select("row", "group", "block")), "row"
    )
    uncompared = _find_uncompared_groups(
        blocked.select("*", _prefix_postings(similarity))
    )
    targets = uncompared.join(
        stage(_find_reachable_blocks(crowded_docs, similarity)), "row", "left"
    )

    own_block = F.col("block")
    other_block = F.col("other_block")
    probes = targets.select(
        "row", "component", "block", _candidate_blocks().alias("visits")
    ).join(candidates, "row")
    side = F.when(own_block == other_block, F.col("home")).otherwise(own_block)
    tiles = probes.withColumn("other_block", F.explode("visits")).withColumns(
        {
            "low": F.least(own_block, other_block),
            "high": F.greatest(own_block, other_block),
            "side": side,
        }
    )
    return _link_tiles(tiles, ["low", "high"], ["component"], similarity).select(
        "component", "linked_to"
    )


def _find_uncompared_groups(postings: DataFrame) -> DataFrame:
    """Return the groups each document still needs to be compared with, in the ``unmet`` column.

    A group qualifies if one of its members shares a prefix posting list with the document but neither its component
    nor its ``home`` block. Each posting list is first aggregated from documents to its few groups, and dropped if all
    its documents are already linked or compared.
    """

    def constant_or_null(name: str) -> Column:
        return F.when(
            (F.min(name) == F.max(name)) & (F.count(name) == F.count("*")), F.min(name)
        ).alias(name)

    def needs_comparison(other: Column) -> Column:
        return ~(
            F.equal_null(other["component"], "component")
            | F.equal_null(other["home"], "home")
        )

    by_group = postings.groupBy("posting", "group", "blocks", "crowded").agg(
        constant_or_null("component"), constant_or_null("home")
    )
    group_info = F.struct(
        F.struct("group", "blocks", "crowded").alias("host"), "component", "home"
    )
    by_posting = by_group.groupBy("posting").agg(
        F.collect_list(group_info).alias("groups"),
        constant_or_null("component"),
        constant_or_null("home"),
    )
    pending_lists = by_posting.filter("component IS NULL AND home IS NULL").select(
        "posting", "groups"
    )
    uncompared = F.array_distinct(
        F.flatten(F.collect_set(F.filter("groups", needs_comparison)["host"]))
    )
    by_document = lookup(postings, pending_lists, ["posting"], "inner").groupBy(
        "row", "component", "block"
    )
    return by_document.agg(uncompared.alias("unmet")).filter(F.size("unmet") > 0)


def _find_reachable_blocks(
    crowded_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the crowded blocks that may contain a match (``reach``) for each document with enough rare shingles.

    This is prefix filtering: a match can lack at most ``100 - percent`` percent of a document's shingles, so it must
    contain at least one shingle from any larger subset. The bound is exact, and the rarest shingles prune the most.
    """
    location = F.struct("group", "block").alias("place")
    shingles = crowded_docs.select(
        "row", "n_shingles", location, F.explode("shingles").alias("shingle")
    )
    locations = shingles.select("shingle", "place").distinct()
    rare = (
        locations.groupBy("shingle")
        .count()
        .filter(F.col("count") <= RARE_BLOCKS)
        .select("shingle")
    )
    block_lists = (
        lookup(locations, rare, ["shingle"], "inner")
        .groupBy("shingle")
        .agg(F.collect_list("place").alias("places"))
    )

    rarest_first = F.sort_array(F.collect_list(F.struct(F.size("places"), "places")))[
        "places"
    ].alias("lists")
    by_document = (
        lookup(shingles, block_lists, ["shingle"], "inner")
        .groupBy("row", "n_shingles")
        .agg(rarest_first)
    )
    prefix_length = F.expr(f"int({100 - similarity.percent} * n_shingles div 100) + 1")
    reachable_blocks = F.array_distinct(F.flatten(F.slice("lists", 1, prefix_length)))
    return by_document.filter(F.size("lists") >= prefix_length).select(
        "row", reachable_blocks.alias("reach")
    )


def _candidate_blocks() -> Column:
    """Return the blocks of a document's ``unmet`` groups, except crowded blocks known to be outside its ``reach``."""

    def get_group_blocks(group: Column) -> Column:
        all_blocks = F.transform(
            F.sequence(F.lit(0), group["blocks"] - 1),
            lambda i: F.xxhash64(group["group"], i),
        )
        reachable_blocks = F.filter(
            "reach", lambda location: location["group"] == group["group"]
        )["block"]
        return F.coalesce(F.when(group["crowded"], reachable_blocks), all_blocks)

    return F.array_distinct(F.flatten(F.transform("unmet", get_group_blocks)))


def _prefix_postings(similarity: SimilarityConfig) -> Column:
    return F.explode(
        F.slice("postings", 1, F.size("postings") - similarity.min_matches + 1)
    ).alias("posting")


def _required_block_count(similarity: SimilarityConfig) -> Column:
    return F.ceil(F.sum("load") / similarity.block_shingles).alias("blocks")


def _assign_block(group_col: str) -> Column:
    """Hash the row into one of its group's ``blocks``. The block id is the hash of the group and the block index."""
    return F.xxhash64(group_col, F.pmod(F.xxhash64("row"), "blocks"))


def _link_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Cluster each tile's rows and set ``linked_to`` to the ``component`` of each cluster's most central row."""
    min_matches = similarity.min_matches
    percent = similarity.percent
    passthrough_cols = [*keys, *carried]

    def link_rows(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("centrality", "descending"), ("row", "descending")])
        representatives = link_tile(tile, min_matches, percent)
        return tile.select(passthrough_cols).append_column(
            "linked_to", tile["component"].take(representatives)
        )

    rows = tiles.select(
        *dict.fromkeys(
            [
                *passthrough_cols,
                "row",
                "component",
                "side",
                "centrality",
                "postings",
                "shingles",
            ]
        )
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in rows.select(passthrough_cols).dtypes
    )
    return rows.groupBy(*keys).applyInArrow(link_rows, f"{schema}, linked_to bigint")
