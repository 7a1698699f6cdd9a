"""Merkle tree fingerprints of documents, built using only Spark SQL functions.

The leaves are a text's paragraphs, split on line feeds. Sections use content-defined chunking: a section ends at an
empty paragraph or after any paragraph whose digest is in the lowest eighth of the hash range. This way, a text without
blank lines still splits into sections, and an insertion does not shift later boundaries. Leaves, sections and roots are
hashed with different tags for domain separation. Two roots are therefore equal if and only if the texts are, and an
edit changes only the ancestors of the edited leaves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.llm.frames import let
from leadtally.scratch import stage

SECTION_BOUNDARY_THRESHOLD = "2"
DIGEST_CHARS = 64


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a full text: a ``root`` and ``sections``, each with a ``digest`` and ``paragraphs``.

    Each paragraph has a ``digest`` and a ``length`` in code points. Digests are hex-encoded SHA-256. A null text is
    treated as the empty string, which has one empty paragraph. Runtime is linear in the text length.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    leaves = F.transform(
        paragraphs,
        lambda para: F.struct(
            _digest("paragraph", para), F.length(para).alias("length")
        ),
    )

    def with_root(sections: Column) -> Column:
        root = _digest("document", F.array_join(sections["digest"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    return let(let(leaves, _build_sections), with_root)


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' distinct leaves: 1 if equal, 0 if disjoint."""

    def sum_weights(leaves: Column) -> Column:
        return F.aggregate(
            leaves, F.lit(0.0), lambda acc, leaf: acc + _leaf_length(leaf) + 1
        )

    def weighted_jaccard(left: Column, right: Column) -> Column:
        return sum_weights(F.array_intersect(left, right)) / sum_weights(
            F.array_union(left, right)
        )

    return let(
        _encode_leaves(tree),
        lambda left: let(
            _encode_leaves(other), lambda right: weighted_jaccard(left, right)
        ),
    )


def diff_paragraphs(
    versions: DataFrame, before_col: str = "before", after_col: str = "after"
) -> DataFrame:
    """Return the paragraphs that differ between two Merkle trees of each ``doc_id``, without reading either text.

    Only rows with different roots are expanded, and within them only sections missing from the other tree. The result
    has one row per paragraph: ``doc_id``, ``change`` (``removed`` or ``added``), and its ``start`` and ``length`` in
    code points within the version that contains it. For repeated paragraphs, the last occurrences count as changed.
    Paragraphs that only moved are not reported. A null tree has no paragraphs, and duplicate rows are each reported.
    """
    changed = versions.filter(
        ~versions[before_col]["root"].eqNullSafe(versions[after_col]["root"])
    )
    sides = F.create_map(
        F.lit("removed"),
        changed[before_col]["sections"],
        F.lit("added"),
        changed[after_col]["sections"],
    )
    pairs = stage(
        changed.select(
            "doc_id",
            sides.alias("sides"),
            F.monotonically_increasing_id().alias("pair"),
        )
    )
    trees = pairs.select(
        "pair", "doc_id", F.explode("sides").alias("change", "sections")
    )

    sections = trees.select(
        "pair", "doc_id", "change", F.posexplode("sections").alias("place", "node")
    )
    section_size = F.aggregate(
        "node.paragraphs.length", F.lit(0), lambda acc, length: acc + length + 1
    )
    sections = _find_unmatched_nodes(
        sections.withColumn(
            "start", _exclusive_running_sum(section_size, "pair", "change")
        )
    )

    paragraphs = F.posexplode("node.paragraphs").alias("place", "node")
    leaves = sections.select("pair", "doc_id", "change", "start", paragraphs)
    start = F.col("start") + _exclusive_running_sum(
        F.col("node.length") + 1, "pair", "change", "start"
    )
    return _find_unmatched_nodes(leaves.withColumn("start", start)).select(
        "doc_id", "change", "start", "node.length"
    )


def _digest(tag: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{tag}:"), content), 256).alias("digest")


def _build_sections(leaves: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        leaf = F.element_at(leaves, position)
        return (
            (position == F.size(leaves))
            | (leaf["length"] == 0)
            | (leaf["digest"] < SECTION_BOUNDARY_THRESHOLD)
        )

    def split_leaves(ends: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.slice(leaves, start + 1, end - start)

        return F.transform(ends, slice_section)

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _digest("section", F.array_join(paragraphs["digest"], "")),
            paragraphs.alias("paragraphs"),
        )

    return F.transform(
        let(
            F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end), split_leaves
        ),
        build_section,
    )


def _encode_leaves(tree: Column) -> Column:
    """Concatenate each leaf's digest and length, since Spark hashes strings but not structs in set operations."""
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    return F.transform(
        paragraphs, lambda leaf: F.concat(leaf["digest"], leaf["length"].cast("string"))
    )


def _leaf_length(leaf: Column) -> Column:
    return F.substr(leaf, F.lit(DIGEST_CHARS + 1)).cast("int")


def _exclusive_running_sum(size: Column, *partition_cols: str) -> Column:
    return F.sum(size).over(Window.partitionBy(*partition_cols).orderBy("place")) - size


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes left after matching digests one-to-one across sides. No window spans more than one pair."""
    digest_window = Window.partitionBy("pair", "node.digest")
    side_window = Window.partitionBy("pair", "node.digest", "change")
    other_side_count = F.count("*").over(digest_window) - F.count("*").over(side_window)
    is_unmatched = F.row_number().over(side_window.orderBy("start")) > other_side_count
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")
