"""Main text of a web page, by the distribution of text over its lines.

Markup is stripped to one line per block element. Lengths are summed over a sliding window of
lines: the text begins where the sum surges, ends where it dives to nothing, and what stands
between is kept whole. Link text has no length. A surge needs ``SURGE`` characters, or half of the
page's densest window if that is less, so that a short text is one too. Short lines on the other
side of a gap belong to the text if they stand in the same element.

The page's own text competes with each ``article`` or ``main`` element, whose text weighs ``WEIGHT``
times as much; the heaviest wins. With an element win the lines of those around it, and articles
inside or beside it that are no teasers; there any text is a surge. A teaser has a link and less than a ``WEIGHT``-th of the
winner's text.

Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and
styles are left out wherever they stand, by element or by the words of their class, id or
role; of a header inside an article its headings stay. Unclosed elements are closed as
browsers do. A page without html, or without such text, gives an empty string.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3   # lines summed
SURGE = 80   # characters in a window that surely open the text
WEIGHT = 4   # characters outside that one in an article element counts for

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr", "td", "th"}}
_ASIDE = frozenset("nav header footer aside form menu button select dialog svg object audio video canvas".split())
#: Words in a class, id or role that mark what is not the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary notice notices cookie "
    "cookies consent gdpr alert popup modal comment comments respond replies disqus newsletter subscribe "
    "signup login search share sharing social related pagination".split())
#: Elements that hold a text together.
_HOLDERS = frozenset("article blockquote div main section td".split())
_LAYOUT_WORDS = frozenset("with has no without".split())


def _left_out(tag: str, rest: str) -> bool:
    if tag in _ASIDE:
        return True
    if tag in ("html", "body", "main", "article") and "comment" not in rest.lower():
        return False
    for value in _NAMED.findall(rest):
        for name in value.strip("\"'").split():
            words = set(re.split(r"[-_:]+", _HUMP.sub("-", name).lower()))
            if words & _ASIDE_WORDS and not words & _LAYOUT_WORDS:
                return True
    return False


class Line(NamedTuple):
    """A block of text: its length outside links, the article elements around it, and what holds it."""

    text: str
    plain: int = 0
    articles: tuple[int, ...] = ()
    holder: int = 0


class _Open(NamedTuple):
    """An open element: whether it is left out (1: but for headings), and what its lines get."""

    tag: str = ""
    out: int = 0
    articles: tuple[int, ...] = ()
    holder: int = 0
    link: bool = False


def _lines(page: str) -> list[Line]:
    lines: list[Line] = []
    parts: list[str] = []
    plain = elements = 0
    stack = [_Open()]

    def flush() -> None:
        nonlocal plain
        text = " ".join("".join(parts).split())
        if text:
            lines.append(Line(text, plain, stack[-1].articles, stack[-1].holder))
        parts.clear()
        plain = 0

    def read(text: str) -> None:
        nonlocal plain
        if not stack[-1].out:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if not stack[-1].link:
                plain += len(text.strip())

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            read(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _VOID:
            continue
        if tag in _BLOCKS:  # closes an open paragraph, an item closes the one before
            closes = _ITEMS.get(tag, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in closes:
                    del stack[depth:]
                elif stack[depth].tag in _BLOCKS:
                    break
        _, out, articles, holder, link = stack[-1]
        if out == 1 and tag in _HEADINGS:
            out = 0
        elif not out and _left_out(tag, found["rest"]):
            out = 1 if tag == "header" and articles else 2
            if tag in ("nav", "header", "footer", "aside"):  # a gap between two parts of the page
                lines.extend([Line("")] * WINDOW)
        if not found["rest"].endswith("/") or tag in _BLOCKS:
            elements += 1
            stack.append(_Open(tag, out, (*articles, elements) if tag in ("article", "main") else articles,
                               elements if tag in _HOLDERS else holder, link or tag == "a"))
    read(page[at:])
    flush()
    return lines


def _between(sizes: list[int], surge: int = SURGE) -> list[int]:
    """Lines between the surge and dive points of their lengths."""
    blocks = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes))]
    surge = min(surge, max(blocks, default=0) / 2)
    kept, reading = [], False
    for i, block in enumerate(blocks):
        reading = block > 0 and (reading or block >= surge)
        if reading:
            kept.append(i)
    return kept


def _outside(lines: list[Line]) -> list[int]:
    """The text outside article elements, with short lines beyond a gap in the elements that hold it."""
    kept = _between([0 if line.articles else line.plain for line in lines])
    holders = {lines[i].holder for i in kept if lines[i].plain} - {0}
    return [i for i, line in enumerate(lines) if not line.articles and (i in set(kept) or line.plain and line.holder in holders)]


def _inside(lines: list[Line], held: Counter[int], winner: int) -> list[int]:
    """The text of the heaviest article element and of those that belong to it."""
    around = next(line.articles[:line.articles.index(winner)] for line in lines if winner in line.articles)
    linked = {line.articles[-1] for line in lines if line.articles and line.plain < len(line.text)}
    teasers = {a for a in linked if WEIGHT * held[a] < held[winner]} - {winner, *around}
    kept = _between([len(line.text) if line.articles and not teasers & {*line.articles} else 0 for line in lines], 1)
    return [i for i in kept if lines[i].articles and not teasers & {*lines[i].articles}]


def main_text(page: str | None) -> str:
    """The text between the surge and dive points of a page, one line per block."""
    lines = _lines(page or "")
    outside, held = _outside(lines), Counter()
    for line in lines:
        if line.articles:
            held[line.articles[-1]] += line.plain
    winner = max(held, key=held.get, default=0)
    if held and WEIGHT * held[winner] >= sum(lines[i].plain for i in outside):
        outside = _inside(lines, held, winner)
    return "\n".join(lines[i].text for i in outside if lines[i].text)


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """Column of the main text of each page of an html column."""
    return pages.map(main_text, na_action=None).astype(object)
