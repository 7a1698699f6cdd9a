"""A small synthetic training set of labelled pages, for callers without their own labelled data.

Each page is generated by filling a template with article and boilerplate snippets. ``[+p]`` is a placeholder for an
article paragraph and ``[-p]`` for a boilerplate paragraph; the classifier never sees the words themselves. Many
templates use misleading markup so that the decision tree does not overfit to it.
"""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGES_PER_TEMPLATE = 20

# Possible word counts per placeholder type: label (l), sentence (s), paragraph (p) and any length (a).
WORD_COUNTS = {
    "l": (1, 2, 3),
    "s": (4, 6, 8, 11, 14),
    "p": (18, 25, 35, 50, 80, 150, 400),
    "a": (1, 2, 5, 12, 30, 90, 300),
}

_MENU = "<ul><li><a href=/>[-l]</a><li><a href=/>[-l]</a><li><a href=/>[-l]</a></ul>"
_TEASERS = "<h3>[-l]</h3><ul><li><a href=/>[-s]</a><li><a href=/>[-s] [-s]</a> [-l]<li><a href=/>[-p]</a></ul>"

HTML_SNIPPETS = {
    "top": (
        f"<header><h1>[-l]</h1><p>[-s]</header><nav>{_MENU}</nav>",
        f"<nav>{_MENU}</nav><div class=ad>[-a]</div>",
        f"<div>[-s]</div>{_MENU}",
        f"<div class=cookie-notice><p>[-p]<p>[-l]</div><div>[-l]</div>{_MENU}",
        f"<div id=masthead>[-a]</div>{_TEASERS}<div class=breadcrumb><a href=/>[-l]</a> [-s]</div>",
        _MENU,
        "",
    ),
    "bottom": (
        "<footer>[-a]</footer>",
        f"<aside><h3>[-l]</h3><p>[-p]</p>{_TEASERS}</aside><div class=footer>[-s]</div>",
        "<section id=comments><h2>[-l]</h2><p>[-p]<p>[-a]<p>[-p]</section>",
        f"{_TEASERS}{_MENU}<div>[-s]</div>",
        f"<form><p>[-a]<p>[-l]</form>{_MENU}<p>[-l]</p>",
        "",
    ),
    "title": ("<h1>[+s]</h1>", "<h1>[+l]</h1>", "<h1>[+s] [+s]</h1>"),
    "story": (
        "<p>[+p]</p>",
        "<p>[+p]<p>[+p] <a href=/>[+l]</a></p>",
        "<p>[+s] [+s] <a href=/>[+l] [+l]</a><h2>[+s]</h2><p>[+p] <a href=/>[+s]</a><p>[+p]</p>",
        "<p>[+p]<h2>[+l]</h2><p>[+s]<p>[+p]<blockquote>[+s]</blockquote><p>[+p]</p>",
        "<div>[+p]</div><div class=advert>[-a]</div><div>[+p] <a href=/>[+s]</a></div><div>[+s]</div>",
        "<p>[+p]<ul><li>[+l]<li>[+s]<li>[+l]</ul><pre>[+l] <span class=comment>[+s]</span></pre><p>[+p]</p>",
    ),
    "notes": (
        "<p>[+a]</p>",
        "<p>[+a]<p>[+a]<p>[+a]<p>[+a]</p>",
        "<p>[+a]<table><tr><td>[+l]<td>[+l]</table><aside>[-a]</aside><p>[+s] <a href=/>[+l]</a></p>",
        f"<p>[+a]<p>[+a]</p>{_TEASERS}",
        "<p>[+a]<p><a href=/>[-l]</a> <a href=/>[-l]</a><div class=comments><p>[-a]<p>[-p]</div>",
    ),
}

PAGE_TEMPLATES = (
    # Accurate semantic markup.
    "{top}<article>{title}{notes}</article>{bottom}",
    "{top}<main>{title}{notes}</main>{bottom}",
    "{top}<div>[-a]</div><article><header>{title}</header>{story}</article><div><p>[-p]<p>[-a]</div>{bottom}",
    "{top}<div role=main>{title}{story}<form><p>[-a]</form></div><p>[-a]</p>{bottom}",
    "<article><p>[+a]<p>[+a]</article>",
    "{top}<article>{story}{story}</article><div>[-s]</div>",
    # No semantic markup.
    "{top}{title}{story}{bottom}",
    "{top}<div>{title}{story}{story}</div>{bottom}",
    f"<table><tr><td>[-s]<td>{_MENU}<tr><td><h2>[+s]</h2>{{story}}<td>{_TEASERS}<tr><td>[-s]</table>",
    f"{_MENU}{{story}}{_MENU}<p>[-s]</p>",
    f"{_MENU}{{story}}",
    "<p>[+a]</p>",
    "{title}<p>[+s]<p>[+l]<p>[+s]",
    # Misleading markup.
    "{top}<article class='entry topic-ads'>{title}{story}</article>{bottom}",
    "{top}<div class=with-sidebar><article>{title}{notes}</article><div class=sidebar>[-p]</div></div>{bottom}",
    "{top}<div class=comments-open>{title}{story}</div>{bottom}",
    "<form>{top}<div>{title}{story}</div>{bottom}</form>",
    f"{_MENU}<div class=widget>{{story}}{{story}}</div><footer>[-s]</footer>",
    f"<div class=banner-layout>{_MENU}<article>{{story}}</article></div><footer>[-s]</footer>",
    "{top}<div>{title}{story}{story}</div><article><h3><a href=/>[-s]</a></h3><p>[-s] [-s]</article>{bottom}",
    f"{_MENU}<article><p>[-s] <a href=/>[-l]</a></article><div>{{story}}{{story}}</div><footer>[-s]</footer>",
    "{top}<article><p>[-s]<p>[-p]</article><div>{title}{story}{story}</div><article><p>[-s]</article>{bottom}",
    "<div class=masthead>[-s]</div><div class=has-comments>{title}{story}</div>",
    "{top}<main><article>{title}{story}</article><div><h2>[-l]</h2><article><p>[-a]</article></div></main>{bottom}",
    "{top}<article>{title}{story}<div id=replies><article>[-p]</article><article>[-a]</article></div></article>",
)


def generate_labelled_pages(spark: SparkSession) -> DataFrame:
    """Generate synthetic pages with their ``html`` and expected ``main_text``."""
    rng = Random(0)
    pages = [
        _render_page(template, rng)
        for template in PAGE_TEMPLATES
        for _ in range(PAGES_PER_TEMPLATE)
    ]
    main_texts = [" ".join(re.findall("story", page)) for page in pages]
    return spark.createDataFrame(pa.table({"html": pages, "main_text": main_texts}))


def _render_page(template: str, rng: Random) -> str:
    def fill_text(match: re.Match) -> str:
        return " ".join(
            ["story" if match[1] == "+" else "clutter"]
            * rng.choice(WORD_COUNTS[match[2]])
        )

    return re.sub(
        r"\[([+-])(\w)\]",
        fill_text,
        re.sub(r"{(\w+)}", lambda match: rng.choice(HTML_SNIPPETS[match[1]]), template),
    )
