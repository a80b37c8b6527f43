"""Main text of web pages by rules over their blocks, in two passes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that for it with as was on are by this be from or an at "
    "der die das und in zu den von mit ist im für auf ein eine nicht dem des sich als "
    "le la les de des et en un une que qui dans est pour pas par sur au avec du il "
    "el los las y del se por con para una su al lo como más no es".split()
)
_UNSEEN = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title"
#: What may stand in a tag. It ends at a ``<`` outside quotes, so that the search for the end of a tag that
#: has none doesn't run through the rest of the page.
_ATTRIBUTES = r"""(?:"[^"<]*+"|'[^'<]*+'|"[^"]{0,500}+"|'[^']{0,500}+'|[^'"<>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{_UNSEEN})\b{_ATTRIBUTES}>.*?(?:</(?P=unseen)\s*+>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<more>{_ATTRIBUTES})>|<[!?/][^>]{{0,500}}+>",
    re.IGNORECASE | re.DOTALL,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th tr caption pre blockquote figcaption address summary hr".split()
)
_CONTAINERS = frozenset(
    "body div section article main nav aside header footer form ul ol dl table figure details dialog center".split()
)
#: Elements, and words in class, id or role, of what never belongs to an article.
_OUTSIDE = frozenset("nav aside footer form dialog".split())
_NEVER = frozenset(
    "comment comments reply replies disqus respond ad ads advert advertisement sponsored cookie cookies consent "
    "newsletter subscribe nav navigation breadcrumb breadcrumbs menu footer form search".split()
)
#: Words that also name page layouts around an article, so an article inside still counts.
_AROUND = frozenset("sidebar banner header notice notices popup modal promo related share social widget login".split())

GOOD, BAD, SHORT, NEAR = "good", "bad", "short", "near good"


@dataclass
class Block:
    """The text between two block boundaries, and how much of it is links."""

    place: str | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as a column, in place of one with that name.

    Blocks of the article are joined by empty lines, in page order. Character references are decoded
    and white space in a block becomes single blanks. A null page, and one without an article, has
    an empty text. All other columns stay.
    """
    kept = [name for name in pages.columns if name != text]
    rows = pages.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("page"), F.col(html).alias("html"))
    schema = rows.select("page", F.lit("").alias("text")).schema
    return rows.mapInArrow(_extracted, schema).select(*[F.col(f"page.`{name}`") for name in kept], F.col("text").alias(text))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([extract(page.as_py() or "") for page in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page"), texts], ["page", "text"])


def extract(html: str) -> str:
    """The main text of one page."""
    found = [(block, text) for block in blocks(html) if (text := block.text())]
    labels = []
    for inside, part in groupby(found, lambda one: one[0].place == "article"):
        labels += settle([judge(block, text) for block, text in part], GOOD if inside else BAD)
    return "\n\n".join(text for (_, text), label in zip(found, labels, strict=True) if label == GOOD)


def blocks(html: str) -> Iterator[Block]:
    """Cut a page into blocks, each with the place it stands in: inside an article, outside, or
    neither. Elements that were never closed end with the one around them."""
    open_elements: list[tuple[str, str | None]] = []
    open_names: Counter[str] = Counter()
    block, at, links = Block(None), 0, 0
    for markup in _MARKUP.finditer(html):
        _add(block, html[at : markup.start()], links)
        at, name = markup.end(), (markup["name"] or "").lower()
        if name == "a":
            links = 0 if markup["end"] else 1
        elif name == "br":
            block.parts.append(" ")
        elif name in _BLOCKS or name in _CONTAINERS:
            yield block
            if name in _CONTAINERS:
                _move(open_elements, open_names, name, bool(markup["end"]), markup["more"])
            block, links = Block(open_elements[-1][1] if open_elements else None), 0
    _add(block, html[at:], links)
    yield block


def _add(block: Block, text: str, links: int) -> None:
    block.parts.append(text)
    block.linked += links * len(text)


def _move(
    open_elements: list[tuple[str, str | None]], open_names: Counter[str], name: str, ends: bool, attributes: str
) -> None:
    if ends:
        while open_names[name]:
            closed, _ = open_elements.pop()
            open_names[closed] -= 1
            if closed == name:
                break
        return
    open_names[name] += 1
    around = open_elements[-1][1] if open_elements else None
    words = set(re.split("[^a-z]+", " ".join(_LABELS.findall(attributes)).lower())) if attributes else set()
    place = around
    if around == "never" or name in _OUTSIDE or (name != "body" and words & _NEVER):
        place = "never"
    elif name in ("article", "main"):
        place = "article"
    elif name != "body" and (words & _AROUND or name == "header") and not (name == "header" and around == "article"):
        place = "outside"
    open_elements.append((name, place))


def judge(block: Block, text: str) -> str:
    """First pass: label a block by its links, length, stop words and place.

    What stands in navigation, advertising and the like is never part of an article. Elsewhere, links
    decide first. Long texts with stop words are good. Long ones without are nearly good, as lists of
    names and languages without a list have none. In an article element, half the stop words do.
    """
    links = block.linked / max(sum(map(len, block.parts)), 1)
    if block.place in ("never", "outside"):
        return BAD
    inside = block.place == "article"
    if links > (0.5 if inside else 0.2):
        return BAD
    if len(text) < 70:
        return SHORT
    words = re.findall(r"[^\W\d_]+", text.lower())
    common = sum(word in STOP_WORDS for word in words) / max(len(words), 1)
    return GOOD if common >= (0.05 if inside else 0.1) else NEAR


def settle(labels: list[str], edge: str = BAD) -> list[str]:
    """Second pass: undecided blocks take the label of the nearest decided ones.

    If those before and after disagree, a nearly good block is good, and a short one follows the
    nearer. What is around the blocks, and a tie, count as ``edge``: good in an article element.
    """
    before, after, last = [], [], (edge, -1)
    for at, label in enumerate(labels):
        last = (label, at) if label in (GOOD, BAD) else last
        before.append(last)
    last = (edge, len(labels))
    for at in range(len(labels) - 1, -1, -1):
        last = (labels[at], at) if labels[at] in (GOOD, BAD) else last
        after.append(last)
    settled = []
    for at, (label, (left, i), (right, j)) in enumerate(zip(labels, before, reversed(after), strict=True)):
        if label in (SHORT, NEAR):
            nearer = left if at - i < j - at else right if j - at < at - i else edge
            label = left if left == right else GOOD if label == NEAR else nearer
        settled.append(label)
    if GOOD not in settled and NEAR in labels:
        return [GOOD if label == NEAR else BAD for label in labels]
    return settled
