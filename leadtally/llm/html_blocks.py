"""Split HTML into a flat list of text blocks, with features for classifying each as content or boilerplate."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from leadtally.llm.batches import chunked_udf

# Inline elements do not split a block, void elements have no content, and text in hidden elements is ignored.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)

# Elements that are implicitly closed by the next start tag with the same name.
IMPLICITLY_CLOSED_TAGS = set("a dd dt li p td th tr".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that indicate boilerplate text. Menus and other link lists need no keywords
# because link density already identifies them.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb comment comments complementary consent contentinfo cookie cookies "
    "footer masthead newsletter notice popup promo replies reply responses sidebar sponsored subscribe widget".split()
)

_TRUNCATED_TAG_PATTERN = re.compile("<[a-zA-Z/!?]")


class Block(NamedTuple):
    """The text between two block-level tags, with its classification features.

    Boilerplate markup is only a hint, since sidebar keywords also appear on wrappers around the whole page.
    ``mark_share`` is therefore the fraction of the page's non-link text inside the nearest ancestor marked as
    boilerplate, and ``mark_has_title`` is whether that ancestor contains the title. Both fall back to the whole page
    if there is no such ancestor. ``article_share`` is the same fraction for the nearest ``article`` or ``main``
    ancestor. ``rival_share`` is the fraction for the article containing the title, or 0 if the block is inside it.
    """

    text: str
    words: int
    link_density: float
    heading: bool
    after_title: bool
    mark_share: float
    mark_has_title: bool
    article_share: float
    in_other_article: bool
    rival_share: float


_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}


def extract_text_blocks(html: Column | str) -> Column:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Null HTML yields no blocks."""
    arrow_type = pa.list_(
        pa.struct(
            {
                name: _ARROW_TYPES[py_type]
                for name, py_type in Block.__annotations__.items()
            }
        )
    )

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_BlockParser().read(page or "") for page in pages.to_pylist()], arrow_type
        )

    return chunked_udf(parse_pages, from_arrow_type(arrow_type).simpleString())(html)


@dataclass(slots=True)
class _BlockRange:
    """Half-open range of block indices inside an element. An unclosed element extends to the end of the page."""

    start: int = 0
    stop: int = sys.maxsize


_PAGE, _NOWHERE = _BlockRange(), _BlockRange(0, 0)


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: str = ""
    own: _BlockRange | None = None
    mark: _BlockRange = _PAGE
    article: _BlockRange = _NOWHERE


class _RawBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    place: _Element


class _BlockParser(HTMLParser):
    """HTML parser that tracks only a stack of open elements, so it tolerates unclosed, stray and deeply nested tags."""

    def __init__(self) -> None:
        super().__init__()
        self._stack = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element]] = []
        self._blocks: list[_RawBlock] = []

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        if not _TRUNCATED_TAG_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()
        return _compute_block_features(self._blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_block()
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._stack.append(
                _create_child_element(
                    self._stack[-1], tag, attributes, _BlockRange(len(self._blocks))
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._runs.append((data, self._stack[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some Python versions raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            closed = self._stack.pop()
            closed.own.stop = len(self._blocks)
            self._open_tags[closed.tag] -= 1

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if words := "".join(text for text, _ in runs).split():
            run_sizes = [(len(text.strip()), element) for text, element in runs]
            link_density = sum(
                size for size, element in run_sizes if element.link
            ) / sum(size for size, _ in run_sizes)
            _, dominant_element = max(run_sizes, key=lambda run: run[0])
            self._blocks.append(
                _RawBlock(" ".join(words), len(words), link_density, dominant_element)
            )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], block_range: _BlockRange
) -> _Element:
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).lower()
    tokens = {tag, *re.split(r"[-_\s]", attribute_text)}
    is_article = tag in ("article", "main") or attributes.get("role") == "main"
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or bool(tokens & BOILERPLATE_KEYWORDS)
        or ("header" in tokens and parent.article is _NOWHERE)
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return _Element(
        tag,
        unseen=parent.unseen or tag in HIDDEN_TAGS or is_hidden,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=tag if tag in HEADING_TAGS else parent.heading,
        own=block_range,
        mark=block_range if is_boilerplate and tag not in INLINE_TAGS else parent.mark,
        article=block_range if is_article else parent.article,
    )


def _compute_block_features(blocks: list[_RawBlock]) -> list[Block]:
    prefix_sums = [
        0,
        *accumulate(block.words * (1 - block.link_density) for block in blocks),
    ]

    def text_share(span: _BlockRange) -> float:
        return (prefix_sums[min(span.stop, len(blocks))] - prefix_sums[span.start]) / (
            prefix_sums[-1] or 1
        )

    def title_sort_key(index: int) -> tuple:
        """Rank title candidates: ``h1`` blocks first, then by non-link word count weighted by ancestor text share."""
        _, n_words, link_density, element = blocks[index]
        if element.heading == "h1":
            return True, text_share(element.mark) + text_share(element.article), index
        return (
            False,
            text_share(element.mark)
            * (1 + text_share(element.article))
            * n_words
            * (1 - link_density),
            -index,
        )

    def contains(span: _BlockRange, index: int) -> bool:
        return span.start <= index < span.stop

    title_index = max(range(len(blocks)), key=title_sort_key, default=0)
    main_article = blocks[title_index].place.article if blocks else _NOWHERE
    return [
        Block(
            text,
            n_words,
            link_density,
            heading=bool(element.heading),
            after_title=index >= title_index
            or blocks[title_index].place.heading != "h1",
            mark_share=text_share(element.mark),
            mark_has_title=contains(element.mark, title_index),
            article_share=text_share(element.article),
            in_other_article=element.article is not _NOWHERE
            and not contains(element.article, title_index),
            rival_share=(
                0.0 if contains(main_article, index) else text_share(main_article)
            ),
        )
        for index, (text, n_words, link_density, element) in enumerate(blocks)
    ]
