"""Main text of web pages by tag-path ratios.

Every block of text has a tag path: the block-level elements from the root to
it. A content path carries much text and punctuation for each of its blocks, a
menu or a list of links little. Both ratios are summed per path, smoothed over
neighbouring paths, and multiplied; paths above a threshold are content. The
smallest element that holds all of the content and its headline is the article,
or the article element around it, and its blocks are the text. Elements that say
themselves that they are no content (navigation, adverts, comments, forms) are
left out from the start. A form or a class name can also stand around the whole
page, so these do not count where most of the page's text is within.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<(?:(?P<comment>!--)|[!?]|(?P<end>/?)(?P<name>[a-z][^\s/>]*))", re.IGNORECASE)
# The rest of a tag; a quote opens a value only directly after its equals sign.
TAG_END = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
# Elements whose content is no markup, with their ends.
RAW = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE)
    for name in "script style noscript template textarea iframe svg title".split()
}
NAMING = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

# Elements without content of their own, elements within a line, and elements of text only.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
LEAVES = set("p h1 h2 h3 h4 h5 h6 li td th tr dt dd blockquote pre figcaption".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An element that starts closes an open one of these, up to the container that may hold both.
CLOSES = {
    "li": ("li", {"ul", "ol", "menu"}),
    "dt": ("dt dd", {"dl"}),
    "dd": ("dt dd", {"dl"}),
    "td": ("td th", {"tr", "table"}),
    "th": ("td th", {"tr", "table"}),
    "tr": ("tr", {"table", "tbody", "thead", "tfoot"}),
}

# Elements, roles, and words of a class or id that mark what is not the article.
ASIDE = set("nav footer aside button select dialog menu head object canvas audio video".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar widget footer header masthead topbar comment comments disqus replies cookie "
    "cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription "
    "share sharing social related recommended recommendations login signup signin search pagination pager toolbar "
    "copyright disclaimer hidden".split()
)
CONTENT = {"html", "body", "main", "article"}
# Words of a class that mark the article, when no word of the same class marks an aside.
CONTENT_WORDS = set("article content entry main page post story text".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
NEIGHBOUR_WEIGHT = 0.25
THRESHOLD = 0.5



@dataclass
class Tag:
    """A tag at ``html[start:end]``, the content of a raw element included; comments and the like have no name."""

    start: int
    end: int
    name: str
    closing: bool
    attributes: str


@dataclass
class Page:
    """The elements of a page, numbered in order, and its blocks of text.

    Element 0 holds the whole page. The elements within ``n`` are those from
    ``n`` to ``last[n]``. ``path`` is equal for elements with the same tag path.
    """

    parent: list[int]
    name: list[str]
    path: list[int]
    last: list[int]
    blocks: list[tuple[int, str]]

    def nearest(self, marked: Callable[[int], bool]) -> list[int]:
        """For each element, the closest one at or above it that is marked, or 0."""
        found = [0] * len(self.name)
        for n in range(1, len(found)):
            found[n] = n if marked(n) else found[self.parent[n]]
        return found


def is_aside(name: str, attributes: str, within_article: bool) -> bool:
    """Whether an element surely holds something other than the article."""
    if name in ASIDE or name == "header" and not within_article:
        return True
    if name in CONTENT:
        return False
    for key, value in NAMING.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in ASIDE_ROLES:
            return True
    return False


def seems_aside(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is a form or named like an aside, and whether it is also named like an article."""
    if name in CONTENT:
        return False, False
    aside, article = name == "form", False
    for key, value in NAMING.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        aside |= key == "role" and value == "form"
        if key in ("class", "id"):
            for words in (set(re.split(r"[^a-z]+", part)) for part in value.split()):
                named = not ASIDE_WORDS.isdisjoint(words)
                aside |= named
                article |= not named and not CONTENT_WORDS.isdisjoint(words)
    return aside, article


def tags_of(html: str) -> Iterator[Tag]:
    """All tags, in one pass: what one of them ends is not read again."""
    at, quotes = 0, True
    while found := MARKUP.search(html, at):
        start, name = found.start(), (found["name"] or "").lower()
        if found["comment"]:
            end = html.find("-->", start + 2)
            at = len(html) if end < 0 else end + 3
        else:
            # Where a value's quotes never close, quotes are not trusted from there on.
            rest = TAG_END.match(html, found.end()) if quotes and name else None
            quotes = quotes and bool(rest or not name)
            # A tag without an end takes the rest of the page.
            at = rest.end() if rest else html.find(">", found.end()) + 1 or len(html)
        attributes = html[found.end() : at - 1] if name else ""
        if name in RAW and not found["end"]:
            end = RAW[name].search(html, at)
            at, name = end.end() if end else len(html), ""
        yield Tag(start, at, name, bool(found["end"]), attributes)


def read_page(html: str) -> Page:
    """The page's blocks of text outside elements that surely hold something other than the article."""
    page = Page([0], [""], [0], [0], [])
    doubtful: dict[int, bool] = {}
    paths: dict[tuple[int, str], int] = {}
    pieces: list[str] = []
    # Open elements, the ones among them that are asides, and where each name is open.
    stack, asides, places = [0], 0, defaultdict(list)
    aside = [False]

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not asides and not (places["header"] and not any(places[h] for h in HEADINGS)):
            page.blocks.append((stack[-1], text))

    def close(to: int) -> None:
        nonlocal asides
        flush()
        while len(stack) > to:
            n = stack.pop()
            page.last[n] = len(page.name) - 1
            places[page.name[n]].pop()
            asides -= aside[n]

    def innermost(names: Iterable[str]) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    at = 0
    for tag in tags_of(html):
        pieces.append(html[at : tag.start])
        at, name = tag.end, tag.name
        if name in VOID:
            pieces.append(" ")
        if not name or name in VOID:
            continue
        seems, named = seems_aside(name, tag.attributes)
        if name in INLINE and not seems and not is_aside(name, tag.attributes, True) and not places[name]:
            continue
        if tag.closing:
            if places[name]:
                close(places[name][-1])
            continue
        if name not in INLINE and places["p"]:
            close(places["p"][0])
        closed, within = CLOSES.get(name, ("", ()))
        if (before := innermost(closed.split())) > innermost(within):
            close(before)
        flush()
        n, parent = len(page.name), stack[-1]
        aside.append(is_aside(name, tag.attributes, bool(places["article"] or places["main"])))
        asides += aside[n]
        page.parent.append(parent)
        page.name.append(name)
        page.path.append(paths.setdefault((page.path[parent], name), len(paths) + 1))
        page.last.append(n)
        places[name].append(len(stack))
        stack.append(n)
        if seems:
            doubtful[n] = named
    pieces.append(html[at:])
    close(1)
    flush()
    page.last[0] = len(page.name) - 1
    page.blocks = without_asides(page, doubtful)
    return page


def without_asides(page: Page, doubtful: dict[int, bool]) -> list[tuple[int, str]]:
    """The blocks outside those ``doubtful`` elements that are asides; the value tells which are named like an article.

    An element with most of the page's text is none if it is named like an
    article, holds the headline, or leaves no sentences to the rest of the page.
    """
    if not doubtful:
        return page.blocks
    heads = page.nearest(lambda n: page.name[n] in ("h1", "main"))
    size, headed = [0] * (len(page.name) + 1), [0] * (len(page.name) + 1)
    for n, text in page.blocks:
        size[n + 1] += len(text)
        if heads[n]:
            headed[heads[n] + 1] = 1
    size, headed = [*accumulate(size)], [*accumulate(headed)]

    def within(total: list[int], n: int) -> int:
        return total[page.last[n] + 1] - total[n]

    # Elements with most of the text lie within each other.
    large = {n for n in doubtful if 2 * within(size, n) > size[-1]}
    small = page.nearest(lambda n: n in doubtful and n not in large)
    deepest = page.nearest(lambda n: n in large)
    sentences = {deepest[n] for n, text in page.blocks if not small[n] and len(PUNCTUATION.findall(text)) > 1}
    asides, free = set(doubtful), 0 in sentences
    for n in sorted(large):
        if doubtful[n] or within(headed, n) or not free:
            asides.remove(n)
            free = free or n in sentences
    gone = page.nearest(lambda n: n in asides)
    return [(n, text) for n, text in page.blocks if not gone[n]]


def content_paths(page: Page) -> set[int]:
    """The tag paths whose smoothed, fused ratios reach the threshold."""
    totals: dict[int, list[int]] = {}
    for n, text in page.blocks:
        total = totals.setdefault(page.path[n], [0, 0, 0])
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text)) + 1
        total[2] += 1
    length, marks, count = np.array([*totals.values()], float).T
    kernel = [NEIGHBOUR_WEIGHT, 1 - 2 * NEIGHBOUR_WEIGHT, NEIGHBOUR_WEIGHT]
    smooth = [np.convolve(np.pad(x / count, 1, "edge"), kernel, "valid") for x in (length, marks)]
    fused = smooth[0] * smooth[1] * (length / length.sum())
    return {path for path, score in zip(totals, fused, strict=True) if score >= THRESHOLD * fused.max()}


def article_of(page: Page, chosen: set[int]) -> int:
    """The element that holds all blocks on the chosen paths and the headline before them."""
    places = [k for k, (n, _) in enumerate(page.blocks) if page.path[n] in chosen]
    titles = page.nearest(lambda n: page.name[n] == "h1")
    headlines = [k for k in range(places[0]) if titles[page.blocks[k][0]]]
    article = page.blocks[places[0]][0]
    for k in places + headlines[-1:]:
        while not article <= page.blocks[k][0] <= page.last[article]:
            article = page.parent[article]
    while page.name[article] in LEAVES:
        article = page.parent[article]
    return page.nearest(lambda n: page.name[n] in ("article", "main"))[article] or article


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line; empty for null, empty or text-free pages."""
    page = read_page(html or "")
    if not page.blocks:
        return ""
    article = article_of(page, content_paths(page))
    return "\n".join(text for n, text in page.blocks if article <= n <= page.last[article])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars (code points), one row per input row.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line feed. Pages that are null, empty or
    without an article have empty text. Repeated rows are read each by itself, and
    an empty table gives an empty result. Other columns of ``pages`` are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            columns = {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
