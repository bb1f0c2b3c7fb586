"""Main text of web pages by scoring the page's tree.

Only elements that shape the layout become nodes of the tree.  Elements that
never hold an article (menus, footers, forms, scripts ...) are cut off first.
So are those that a class or id marks as such, unless they hold the article:
themes also mark what is around it.
Each paragraph then passes points to the elements around it: one for being
there, one for each comma and up to three for its length, less the share of
it that is link text.  Its parent gets all of them, the element above half,
and so on.  The element with most points is the article's container; an
``article`` or ``main`` element around it takes its place.  Siblings with a
fair share of the points belong to the article too.  All text of the chosen
elements is kept, whatever its length.

Without an ``article`` or ``main`` element nothing shows where the article ends.
Then the other parts of the page are kept as well, however short, unless they
are mostly links.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't markup.
RAW = "script|style|textarea|title|noscript|iframe|xmp|template|svg"
#: Elements that begin a new block of text.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote",
              "td", "th", "figcaption", "caption", "summary", "address"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "ul", "ol", "dl", "table",
              "thead", "tbody", "tfoot", "tr", "figure", "details", "center", "fieldset"}
#: Elements that are cut off with all they hold.
CUT = {"head", "nav", "aside", "footer", "form", "button", "select", "menu", "dialog", "object"}
#: Names in a class, id or role that mark such parts of a page.
CUT_WORDS = {"banner", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo",
             "cookie", "cookies", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
             "newsletter", "notice", "notices", "pager", "pagination", "popup", "related", "search",
             "share", "sharing", "sidebar", "social", "subscribe", "toolbar", "widget"}
#: Of these, also single paragraphs of an article are cut.
ADVERTS = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "promo", "promoted",
           "sponsor", "sponsored"}
#: Readers' comments go however long they are.
COMMENTS = {"comment", "comments", "disqus", "replies"}
#: Of the same kind, but inside an article they hold its heading.
CUT_OUTSIDE = {"header", "masthead"}
#: Names that may stand beside those above.  With any other, as in ``has-sidebar``
#: or ``related-work``, a name says something else.
PLAIN_WORDS = {"area", "article", "articles", "aside", "bar", "block", "body", "bottom", "box", "button",
               "buttons", "card", "col", "column", "container", "content", "group", "inner", "item",
               "items", "left", "link", "links", "list", "main", "media", "page", "panel", "post",
               "posts", "right", "row", "section", "side", "signup", "site", "slot", "text", "thread",
               "top", "unit", "wrap", "wrapper"}
MARKED = CUT_WORDS | ADVERTS | COMMENTS

TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(eq=False)
class Element:
    """A node of the page's tree; ``cut`` holds for all below it as well.

    A ``marked`` element is cut unless it ``holds`` an article or, on a page
    without one, most of the text.
    """

    name: str
    up: Element | None = None
    cut: bool = False
    marked: bool = False
    holds: bool = False
    size: int = 0
    points: float = 0.0
    within: bool = False
    chosen: bool = field(default=False)


def _marks(attributes: str) -> set[str]:
    """The words of those names in class, id and role that mark a part to be cut."""
    found: set[str] = set()
    for value in MARKS.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in WORD.findall(name)}
            if words <= MARKED | CUT_OUTSIDE | PLAIN_WORDS:
                found |= words - PLAIN_WORDS
    return found


def _element(name: str, attributes: str, up: Element) -> Element:
    marks = _marks(attributes)
    new = Element(name, up, up.cut or name in CUT or not marks.isdisjoint(COMMENTS),
                  within=up.within or name in ("article", "main"))
    if name in ("article", "main"):
        outer = None if new.cut else up
        while outer and not outer.holds:
            outer.holds, outer = True, outer.up
    elif up.within:
        new.marked = not marks.isdisjoint(ADVERTS if name in PARAGRAPHS else CUT_WORDS | ADVERTS)
    else:
        new.cut |= name in CUT_OUTSIDE
        new.marked = bool(marks)
    return new


def _cut_marked(elements: list[Element]) -> None:
    """Cuts the marked ones of ``elements``, which has outer ones first."""
    for e in reversed(elements):
        if e.up:
            e.up.size += e.size
    for e in elements:
        e.cut |= bool(e.up and e.up.cut) or e.marked and not e.holds and (
            elements[0].holds or 2 * e.size <= elements[0].size)


def _blocks(html: str) -> list[tuple[Element, str, float]]:
    """Element, text and share of link text of each block, in page order."""
    found: list[tuple[Element, str, float]] = []
    at, here, link = 0, Element("html"), False
    elements = [here]
    texts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            found.append((here, text, min(1.0, linked / len(text))))
            here.size += len(text)
        texts.clear()
        linked = 0

    for tag in TAG.finditer(html):
        if tag.start() > at and not here.cut:
            text = unescape(html[at:tag.start()])
            texts.append(text)
            linked += len(text) * link
        at = tag.end()
        if not (name := tag["name"]):
            continue
        name, end = name.lower(), bool(tag["end"])
        if name == "a":
            link = not end
        elif name in ("br", "hr", "img"):
            texts.append(" ")
        elif name in PARAGRAPHS or name in CONTAINERS or name in CUT or name in CUT_OUTSIDE:
            close_block()
            link = False
            outer = here
            if end or name in PARAGRAPHS:  # a paragraph ends the one that is open
                stop = CONTAINERS | CUT if name in PARAGRAPHS else set()
                while outer.up and outer.name != name and outer.name not in stop:
                    outer = outer.up
                if outer.name == name and outer.up:
                    here = outer.up
            if not end:
                here = _element(name, tag["more"], here)
                elements.append(here)
    if not here.cut:
        texts.append(unescape(html[at:]))
    close_block()
    _cut_marked(elements)
    return [b for b in found if not b[0].cut]


def _beside(best: Element, blocks: list[tuple[Element, str, float]]) -> list[bool]:
    """Whether each block is in a part of the page beside ``best`` that holds text.

    A part is all that branches off at one place from the elements around
    ``best``.  It is left out if it is mostly links, or just a bare word outside
    of any paragraph, like the label of a control.
    """
    around, up = {best}, best.up
    while up:
        around.add(up)
        up = up.up
    parts: dict[Element | int, tuple[float, bool]] = {}
    places: list[Element | int] = []
    for number, (element, text, links) in enumerate(blocks):
        top = element
        while top not in around and top.up not in around:
            top = top.up
        place = number if top in around else top
        own, prose = parts.get(place, (0.0, False))
        parts[place] = (own + len(text) * (0.5 - links),
                        prose or element.name in PARAGRAPHS or not text.isalnum())
        places.append(place)
    return [parts[place][0] >= 0 and parts[place][1] for place in places]


def main_text(html: str | None) -> str:
    """The blocks of the page's article, with an empty line between them."""
    blocks = _blocks(html or "")
    scored: dict[int, Element] = {}
    for element, text, links in blocks:
        if re.match("h[1-6]$", element.name):
            continue
        points = (1 + text.count(",") + min(3.0, len(text) / 100)) * (1 - links)
        to = element.up if element.name in PARAGRAPHS else element
        while to and points > 0.1:
            to.points += points
            scored[id(to)] = to
            to, points = to.up, points / 2
    if not scored:
        return "\n\n".join(text for _, text, _ in blocks)
    best = max(scored.values(), key=lambda e: e.points)
    around = best
    while around and around.name not in ("article", "main"):
        around = around.up
    best = around or best
    best.chosen = True
    for e in scored.values():
        e.chosen |= e.up is best.up and (e.name == "article" or e.points >= max(5.0, 0.2 * best.points))

    def kept(element: Element | None) -> bool:
        while element and not element.chosen:
            if element.up is best.up and element.name in PARAGRAPHS and not around:
                return True
            element = element.up
        return element is not None

    beside = [False] * len(blocks) if around else _beside(best, blocks)
    return "\n\n".join(text for (element, text, _), also in zip(blocks, beside, strict=True)
                       if also or kept(element))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Pages are read by themselves, so repeated rows come back repeated.  A NULL
    or empty page, or one without an article, has an empty text.  Other
    columns are ignored.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    found = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"),
                         text(pages[html]).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
