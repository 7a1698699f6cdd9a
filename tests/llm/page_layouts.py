"""Synthetic HTML pages in layouts absent from the built-in training table, mapped to their expected extracted text."""

from tests.llm.corpora import generate_text

MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{label}'>{label}</a></li>"
        for label in ("Home", "World news", "Contact")
    )
    + "</ul>"
)
FIRST = generate_text(70, 1)
SECOND = generate_text(45, 2)
CHATTER = generate_text(60, 3)
TEASER = generate_text(14, 4)

_TITLE = "<h1>Bridge opens</h1>"
_BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
_STORY = _TITLE + _BODY
_TEXT = f"Bridge opens {FIRST} {SECOND}"
_CODE = (
    '<pre><code>x = 1 <span class="token comment"># set the count</span></code></pre>'
)


def _wrap_in_page(content: str) -> str:
    return f"<html><body><nav>{MENU}</nav>{content}<footer>All rights reserved by the owner</footer></body></html>"


# Pages whose markup makes the main content look like boilerplate, or vice versa.
MISLEADING_PAGES = {
    _wrap_in_page(f'<article class="post tag-social-media">{_STORY}</article>'): _TEXT,
    _wrap_in_page(f'<article class="post category-cookies">{_STORY}</article>'): _TEXT,
    _wrap_in_page(
        f'<article class="post category-cookies">{_BODY}</article>'
    ): f"{FIRST} {SECOND}",
    _wrap_in_page(
        f'<div class="content-sidebar-wrap"><article>{_STORY}</article><aside>{CHATTER}</aside></div>'
    ): _TEXT,
    f"<form action=/post>{_wrap_in_page(f'<article>{_STORY}</article>')}</form>": _TEXT,
    _wrap_in_page(
        f"<div>{_STORY}</div><article><a href=/next>Read this next</a><p>{TEASER}</p></article>"
    ): _TEXT,
    _wrap_in_page(
        f"<article><p>{TEASER}</p></article><div class=story>{_STORY}</div>"
    ): _TEXT,
    _wrap_in_page(
        f'<article>{_STORY}<section id="related-work"><p>{CHATTER}</p></section></article>'
    ): f"{_TEXT} {CHATTER}",
    _wrap_in_page(
        f"<article>{_STORY}{_CODE}</article>"
    ): f"{_TEXT} x = 1 # set the count",
    _wrap_in_page(
        f'<article>{_STORY}</article><div id="responses"><article><p>{CHATTER}</p></article></div>'
    ): _TEXT,
    _wrap_in_page(
        f'<div class=post>{_STORY}</div><ol class="comments">{f"<li>{CHATTER}" * 30}</ol>'
    ): _TEXT,
}

# Pages with no article elements and no class or id attributes.
NON_SEMANTIC_PAGES = {
    f"<center><b>The Gazette</b></center>{MENU}<hr>{_STORY}<hr>{MENU}<small>Since 1999</small>": _TEXT,
    f"<table><tr><td>{MENU}<td><h2>Bridge opens</h2>{FIRST}<br><br>{SECOND}<td>{MENU}</table>": _TEXT,
    f"<div>{MENU}</div><section>{_TITLE}<dl><dt>Why now?<dd>{FIRST}<dt>And then?<dd>{SECOND}</dl></section>{MENU}": (
        f"Bridge opens Why now? {FIRST} And then? {SECOND}"
    ),
    f"<div><p>{TEASER}</p></div>{MENU}<div>{_STORY}</div><div><h4>More</h4>{MENU}</div>": _TEXT,
    f"{MENU}<div>{_STORY}</div><div><h2>Two readers write</h2><p>{CHATTER}</p><p>{TEASER}</p></div>{MENU}": _TEXT,
    f"<p><a href=/>Back</a> | <a href=/i>Index</a></p><pre>{FIRST}</pre><p><a href=/n>Next page</a></p>": FIRST,
}
