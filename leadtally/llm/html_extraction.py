"""Extract the main text of web pages.

Each page is split into a flat list of blocks. A decision tree classifies each block using its word count and link
density, those of its two neighbours, and the fraction of the page's text inside its ancestor elements. See
Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", WSDM 2010. A page's blocks stay
in a single row, so extraction needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm.decision_tree import Tree, predict_tree, fit_tree
from leadtally.llm.frames import let
from leadtally.llm.html_blocks import Block, extract_text_blocks

MAX_DEPTH = 10
MIN_GAIN = 4.0
MAX_TRAINING_BLOCKS = 20_000


def fit_block_tree(examples: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS) -> Tree:
    """Fit a block classifier on ``html`` pages, labelling a block as content if ``main_text`` contains its text.

    At most ``max_blocks`` blocks are used, sampled by hash. With no examples, the tree classifies nothing as content.
    """

    def label_blocks(blocks: Column) -> Column:
        def to_training_row(block: Column, index: Column) -> Column:
            features = (
                value.alias(name)
                for name, value in _block_features(blocks, index).items()
            )
            return F.struct(
                *features, F.col("main_text").contains(block["text"]).alias("content")
            )

        return F.transform(blocks, to_training_row)

    labelled_blocks = examples.filter("main_text IS NOT NULL").select(
        F.inline(let(extract_text_blocks("html"), label_blocks))
    )
    sample = (
        labelled_blocks.orderBy(F.xxhash64(*labelled_blocks.columns))
        .limit(max_blocks)
        .toArrow()
    )
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = columns.pop("content")
    return fit_tree(columns, labels, MAX_DEPTH, MIN_GAIN)


def extract_main_text(html: Column | str, tree: Tree) -> Column:
    """Return a page's content blocks in document order, joined by single spaces. There is no limit on page length.

    Returns an empty string if the page is null, empty or has no content. Malformed markup is parsed on a best-effort
    basis. Duplicate blocks are classified independently in their own context, and no other column is affected.
    """

    def join_content(blocks: Column) -> Column:
        content = F.filter(
            blocks, lambda _, index: predict_tree(tree, _block_features(blocks, index))
        )
        return F.array_join(content["text"], " ")

    return let(extract_text_blocks(html), join_content)


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the features of the block at ``index``. A missing neighbour has zero word count and link density."""
    block, previous_block, next_block = (
        F.get(blocks, index + offset) for offset in (0, -1, 1)
    )
    features = {name: block[name] for name in Block._fields if name != "text"}
    for prefix, neighbour in (("previous", previous_block), ("next", next_block)):
        features |= {
            f"{prefix}_{name}": neighbour[name] for name in ("words", "link_density")
        }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
