"""Connected components by randomised contraction.

In each iteration every node is merged into the member of its neighbourhood with the lowest hash, and the edges are
relabelled. Each iteration removes a constant fraction of the nodes regardless of path length, and uses only
aggregations and lookup joins, so high-degree nodes are not a bottleneck. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.operators.joins import lookup
from leadtally.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph, given an edge list of two non-null bigint columns.

    Returns ``node`` and ``component`` for every node that is connected to another. The component id is one of its
    node ids, not necessarily the lowest.
    """
    remaining_edges = stage(_normalize_edges(edges.toDF("a", "b")))
    leaders_by_iteration: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        leaders = stage(
            _choose_leaders(remaining_edges, seed=len(leaders_by_iteration))
        )
        remaining_edges = stage(
            _normalize_edges(
                relabel(relabel(remaining_edges, "a", leaders), "b", leaders)
            )
        )
        leaders_by_iteration.append(leaders)

    labels = (
        leaders_by_iteration.pop()
        if leaders_by_iteration
        else remaining_edges.toDF("node", "component")
    )
    for leaders in reversed(leaders_by_iteration):
        labels = relabel(leaders, "component", labels)
    return stage(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in its neighbourhood, including itself.

    With an odd ``seed``, a leaf always merges into its only neighbour. This contracts a star in one iteration
    instead of halving it.
    """
    arcs = edges.select(
        F.inline(
            F.array(
                *(F.expr(f"struct({a} AS node, {b} AS other)") for a, b in ("ab", "ba"))
            )
        )
    )
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "other")
    )
    should_merge = (F.min(neighbour_hash) < node_hash) | (
        (F.count("*") == 1) & F.lit(seed % 2 == 1)
    )
    leader = F.when(should_merge, F.min_by("other", neighbour_hash)).otherwise(
        F.col("node")
    )
    return arcs.groupBy("node").agg(leader.alias("component"))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` using a two-column (node, label) mapping. Unmapped nodes are unchanged."""
    labelled = lookup(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
