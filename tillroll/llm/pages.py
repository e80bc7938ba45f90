"""The main text of web pages.

A page is read as a flat list of text blocks. Each is described by its words, its
share of linked words, the same of the blocks around it, and whether it stands in an
article or in a part that never belongs to one. A decision tree keeps or drops it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stay within a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose nesting says where a block stands.
NESTED = frozenset(
    "article aside dialog div footer form header main menu nav section ul ol table fieldset details figure blockquote".split()
)
APART = frozenset("aside dialog footer form menu nav".split())
# Words in class, id or role that mark a part as no article text, unless it is an
# article element or holds most of the page's plain text and so must be a frame around one.
HINTS = re.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|"
    r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_\"'-])",
    re.I,
)
# Whole names of parts that are no article text however much they hold.
NEVER = re.compile(
    r"(?:^|[\s\"'=])(?:comments?|replies|disqus|cookies?|consent|gdpr)"
    r"(?:[_-](?:area|banner|bar|body|box|consent|content|list|notice|popup|section|text|thread|wrapper|[0-9]+))*(?=$|[\s\"'])",
    re.I,
)
FRAME_PART = 0.5  # share of the page's words outside links that a frame holds, at least
FEW_LINKS = 0.2  # share of linked words in a frame, at most
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.I)
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|title|noscript|template|textarea|select|button|iframe|svg|object)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*?)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)

# Blocks labelled by hand: 1 is article text. Columns: words, per cent of them in
# links; the same of the block before and of the one after; in an article element;
# in a part that belongs to no article.
LABELLED_BLOCKS = """
 85  0  60  0  70  0  1 0  1
 40  5  12  0  55  0  1 0  1
  1  0  90  0  80  0  1 0  1
  3  0   0  0  95  0  1 0  1
 10  0   2  0 120  3  1 0  1
  2  0  35  0   8 90  1 0  1
 22 30  60  0  45 10  1 0  1
 14 45  70  0  64  0  1 0  1
  9 90  60  0  55  0  1 0  1
  7 95  45  0  70  0  1 0  1
 12 85  30  0  40  5  1 0  1
  7 95  40  0   6 98  1 0  0
  5 99   7 98   6 99  1 0  0
  9 90  50  0   0  0  1 0  0
 12 85  10 90  30  0  1 0  0
 90  0  60  0  70  0  1 1  0
 12  0   5 90  50  0  1 1  0
 30 10  80  0  20  0  1 1  0
  4  0  95  0  10  0  1 1  0
  1 99   0  0   1 99  0 1  0
 12  0   1 99   9  0  0 1  0
  9  0  80  0   0  0  0 1  0
 60  0  12  0  70  0  0 1  0
 35 60  12 80   5  0  0 1  0
110  0   8  0  95  0  0 0  1
 75  4  90  0  60  0  0 0  1
 28  0  45  0  50  0  0 0  1
 18 10  60  0  30  5  0 0  1
  6  0  70  0  85  0  0 0  1
  9  0   3  0 100  0  0 0  1
  2  0  55  0  62  0  0 0  1
 20  0   4 95  80  0  0 0  1
 16  0  50  0   5 90  0 0  1
  3 99   2 99   3 99  0 0  0
 24 80   5 90  12 85  0 0  0
  5  0   2 99   4 95  0 0  0
  4  0   3 90   3  0  0 0  0
  6  0   0  0   2 99  0 0  0
  3  0   4  0   0  0  0 0  0
  8 60  60  0   7 90  0 0  0
  7  0   6 90   0  0  0 0  0
  1  0   2 90   3 90  0 0  0
  2  0   3  0   2  0  0 0  0
  1  0   0  0   4 95  0 0  0
  3  0   1 99  45  0  0 0  1
  5  0   4 90  90  0  0 0  1
  1  0  40  0  66  0  0 0  1
  4  0   0  0  60  0  0 0  1
  3  0   0  0  22  0  0 0  1
"""


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    in_article: bool
    apart: bool


OUTSIDE = ("", False, False, -1)  # where no element is open


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and
    white space made single. Tags left open or closed twice do no harm."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, bool, bool, int]] = []  # open elements: name, in an article, apart, marked part
    places: dict[str, list[int]] = {}  # of the open elements of each name in the stack
    marked: list[list[int]] = []  # first block and end of each part with a word of HINTS
    within: list[int] = []  # the marked part of each block, or -1
    own_apart = in_link = False
    own_part = -1

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, article, apart, part = stack[-1] if stack else OUTSIDE
            in_links = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(text, text.count(" ") + 1, in_links, article, apart or own_apart))
            within.append(part if own_part < 0 else own_part)
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for match in _PIECE.finditer(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        closing = bool(match[2])
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                add(" ")
            continue
        end_block()
        in_link = False
        marks = [x[0] for x in _MARKS.finditer(match[4])] if not closing and "=" in match[4] else []
        never = any(map(NEVER.search, marks))
        hinted = not never and any(map(HINTS.search, marks))
        own_apart, own_part = never and name not in NESTED, -1
        if name not in NESTED:
            if hinted:
                own_part = len(marked)
                marked.append([len(blocks), len(blocks) + 1])
        elif not closing:
            _, article, apart, part = stack[-1] if stack else OUTSIDE
            apart = apart or never or name in APART or (name == "header" and not article)
            if name in ("article", "main"):
                article, part = True, -1
            elif hinted:
                part = len(marked)
                marked.append([len(blocks), -1])
            places.setdefault(name, []).append(len(stack))
            stack.append((name, article, apart, part))
        elif places.get(name):
            for _ in range(len(stack) - places[name][-1]):
                inner, _, _, part = stack.pop()
                places[inner].pop()
                if part >= 0 and (not stack or stack[-1][3] != part):
                    marked[part][1] = len(blocks)
    if at < len(page):
        add(page[at:])
    end_block()
    return without_frames(blocks, within, marked)


def without_frames(blocks: list[Block], within: list[int], marked: list[list[int]]) -> list[Block]:
    """Set ``apart`` for the blocks of marked parts that are no frame of an article.
    Beside an article element there is none, and a part within one frames all of it."""
    if not marked:
        return blocks
    words = np.cumsum([0, *(x.words for x in blocks)])
    linked = np.cumsum([0, *(x.linked for x in blocks)])
    whole = sum(x.words - x.linked for x in blocks if not x.apart)
    named = any(x.in_article and not x.apart for x in blocks)
    frame = []
    for start, end in marked:
        end = len(blocks) if end < 0 else min(end, len(blocks))
        own, links = words[end] - words[start], linked[end] - linked[start]
        plain = own - links
        beside = named and not (start < end and blocks[start].in_article)
        frame.append(not beside and links <= FEW_LINKS * own and plain >= FRAME_PART * whole)
    return [x if part < 0 or frame[part] else x._replace(apart=True) for x, part in zip(blocks, within)]


def describe(blocks: list[Block]) -> np.ndarray:
    """The columns of ``LABELLED_BLOCKS`` but the label, a row for each block."""
    own = np.array([(x.words, 100 * min(1.0, x.linked / x.words), x.in_article, x.apart) for x in blocks], float)
    edge = np.zeros((1, 2))
    around = [np.vstack([edge, own[:-1, :2]]), np.vstack([own[1:, :2], edge])]
    return np.hstack([own[:, :2], *around, own[:, 2:]])


class Node(NamedTuple):
    """``column`` below ``cut`` goes left; a leaf has no column."""

    keep: bool
    column: int | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None


# Columns by how much they say: where a block stands, what it is, what is near it.
QUESTIONS = ((7,), (6,), (1, 0), (3, 5, 2, 4))


def grow(rows: np.ndarray, labels: np.ndarray) -> Node:
    """A decision tree by least Gini impurity. A column that says less is asked only
    where none that says more lowers the impurity."""
    keep = bool(labels.mean() >= 0.5)
    impurity = lambda x: len(x) * x.mean() * (1 - x.mean())
    for columns in QUESTIONS:
        cuts = []
        for column in columns:
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                left = rows[:, column] < cut
                cuts.append((impurity(labels[left]) + impurity(labels[~left]), columns.index(column), cut))
        if cuts and min(cuts)[0] < impurity(labels) - 1e-9:
            _, place, cut = min(cuts)
            left = rows[:, columns[place]] < cut
            return Node(keep, columns[place], cut, grow(rows[left], labels[left]), grow(rows[~left], labels[~left]))
    return Node(keep)


@lru_cache(maxsize=1)
def block_tree() -> Node:
    table = np.array([x.split() for x in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def kept(node: Node, rows: np.ndarray) -> np.ndarray:
    if node.column is None:
        return np.full(len(rows), node.keep)
    left = rows[:, node.column] < node.cut
    out = np.empty(len(rows), bool)
    out[left], out[~left] = kept(node.left, rows[left]), kept(node.right, rows[~left])
    return out


def main_text(page: str) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    blocks = read_blocks(page)
    if not blocks:
        return ""
    return "\n".join(x.text for x, keep in zip(blocks, kept(block_tree(), describe(blocks))) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``
    (page_id, url, html). A null page has an empty text; rows are kept as they come."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
