"""Main text of web pages, by classifying flat text blocks.

A page is read as a sequence of text blocks.  Each block has its word count and link density, those of
its neighbours, the phrases of notices in it, and whether its containers name page furniture or an article.
A decision tree trained on the small labelled table below tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.llm.frames import text_rows
from postpulse.llm.tree_splits import best_split, thresholds

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"  # closes itself
    r"|<(script|style|noscript|template|title|textarea|iframe|svg|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(select|button)(?=[\s/>])(?:(?!</?\2[\s/>]).)*+</\2\s*>"  # one that stays open hides nothing
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# elements whose borders end a text block
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split()
)
# text after <head> belongs to the body, whether or not the head is closed, so a head contains nothing
_CONTAINERS = _BLOCKS - frozenset("p hr h1 h2 h3 h4 h5 h6 li dt dd head".split())
_FURNITURE = frozenset("nav header footer aside menu dialog".split())
_ARTICLE = frozenset("article main".split())
# parts of class, id and role names that tell what a container is for
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo promoted promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_REPLY_NAMES = frozenset("comment comments disqus replies reply".split())
_ARTICLE_NAMES = frozenset("article articlebody content entry main post story text".split())
_STATE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")  # tells what else the page has, such as has-sidebar

# what copyright lines and cookie notices say
NOTICE = re.compile(r"©|\(c\) ?\d{4}|all rights reserved|\buses? cookies|\baccept (?:all )?cookies", re.IGNORECASE)

# How surely a container is furniture.  Forms and names may also stand around a whole page.
_LIKELY, _REPLIES, _SURE = 1, 2, 3
_TEXT_WORDS = 50  # words outside links that make a text rather than a teaser or a notice

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article", "notices")
# Labelled blocks: words, share of words inside links, containers that are furniture, containers that are an
# article, phrases of notices, where the block stands, and 1 for main text.
LABELLED_BLOCKS = (
    # paragraphs, headings, short lines and link lists of articles
    *((words, links, 0, 1, 0, "anywhere", 1) for words in (1, 4, 15, 60, 400) for links in (0.0, 0.2, 1.0)),
    (9, 0.00, 0, 2, 0, "anywhere", 1),
    (4, 0.00, 0, 1, 1, "anywhere", 1),
    (30, 0.05, 0, 1, 2, "anywhere", 1),
    # the same on pages whose containers say nothing
    *((words, links, 0, 0, 0, "anywhere", 1) for words in (8, 15, 30, 60, 150, 400) for links in (0.0, 0.1, 0.3)),
    (1, 0.00, 0, 0, 0, "beside text", 1),
    (2, 0.00, 0, 0, 0, "beside text", 1),
    (4, 0.00, 0, 0, 0, "beside text", 1),
    (70, 0.00, 0, 0, 1, "anywhere", 1),
    (150, 0.02, 0, 0, 2, "anywhere", 1),
    # captions, link lists, notices and copyright lines on such pages
    (1, 0.00, 0, 0, 0, "between links", 0),
    (2, 0.00, 0, 0, 0, "between links", 0),
    (4, 0.00, 0, 0, 0, "between links", 0),
    *((words, links, 0, 0, 0, "anywhere", 0) for words in (1, 3, 12, 40) for links in (0.5, 0.8, 1.0)),
    (3, 0.00, 0, 0, 1, "anywhere", 0),
    (9, 0.00, 0, 0, 1, "anywhere", 0),
    (14, 0.10, 0, 0, 2, "anywhere", 0),
    (30, 0.05, 0, 0, 1, "anywhere", 0),
    # menus, headers, footers, side columns, notices, adverts, forms and reader comments
    *((words, links, 1, 0, 0, "anywhere", 0) for words in (1, 7, 35, 110) for links in (0.0, 0.1, 1.0)),
    *((words, 0.0, furniture, 1, 0, "anywhere", 0) for words in (5, 30, 150) for furniture in (1, 2)),
)
# words and links of a neighbour; the first stands for the page's border
_TEXTS, _LINKS = ((0, 0.00), (3, 0.00), (20, 0.10), (90, 0.02)), ((1, 1.00), (3, 0.80), (9, 1.00))


def labelled_features() -> list[tuple]:
    """``FEATURES`` and the label of every labelled block, once for each pair of neighbours it may have."""
    found = []
    for words, links, furniture, article, notices, place, label in LABELLED_BLOCKS:
        for before, after in product(_TEXTS + _LINKS, repeat=2):
            between = before in _LINKS and after in _LINKS
            if place == "anywhere" or between == (place == "between links"):
                found.append((words, links, *before, *after, furniture, article, notices, label))
    return found


@lru_cache(maxsize=1)
def block_tree(depth: int = 8) -> tuple | int:
    """The tree fitted to ``LABELLED_BLOCKS``: a label, or (feature, threshold, below, above)."""
    table = np.array(labelled_features(), float)
    inputs, labels = table[:, :-1], table[:, -1]
    edges, bins = thresholds(inputs)
    n_bins = 1 + max(map(len, edges))

    def grow(rows: np.ndarray, left: int) -> tuple | int:
        split = best_split(bins[rows], labels[rows], np.arange(len(FEATURES)), n_bins) if left else None
        if not split:
            return int(labels[rows].mean() >= 0.5)
        feature, last = split
        above = bins[rows, feature] > last
        return feature, edges[feature][last], grow(rows[~above], left - 1), grow(rows[above], left - 1)

    return grow(np.arange(len(table)), depth)


def is_main_text(block: tuple, tree: tuple | int) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = above if block[feature] > threshold else below
    return bool(tree)


def _purpose(tag: str, attributes: str) -> tuple[int, bool]:
    """How surely a container is page furniture, and whether it is marked as an article."""
    values = (_STATE.sub("", "".join(m)) for m in _NAMES.findall(attributes)) if attributes else ()
    names = {p.lower() for v in values for p in _NAME_PART.findall(v)}
    article = tag in _ARTICLE or bool(names & _ARTICLE_NAMES)
    if tag in ("html", "body", "main") or tag == "header" and names & _ARTICLE_NAMES:  # an article's own heading
        return 0, article
    if tag in _FURNITURE:
        return _SURE, article
    if names & _REPLY_NAMES:
        return _REPLIES, article
    return _LIKELY if tag == "form" or names & _FURNITURE_NAMES else 0, article


class _Part:
    """A container that is marked as furniture or as an article."""

    __slots__ = ("holder", "tag", "furniture", "article", "words", "has_main", "has_article")

    def __init__(self, holder: int, tag: str, furniture: int, article: bool):
        self.holder, self.tag, self.furniture, self.article = holder, tag, furniture, article
        self.words = 0  # outside links, replies and sure furniture
        self.has_main = tag == "main"
        self.has_article = False  # one long enough to be a text


def _containers_of_parts(parts: list[_Part]) -> list[tuple[int, int]]:
    """Furniture and article containers around the text of each part, its own included.

    What is only likely to be furniture is none if it holds the page's <main>, a whole <article>, or
    nearly all of the page's text, or if it is a long text inside an article, such as a section on
    "social-impact".  Holders come before the parts they hold.
    """
    for part in reversed(parts[1:]):
        holder = parts[part.holder]
        part.has_article |= part.tag == "article" and not part.furniture and part.words >= _TEXT_WORDS
        holder.has_main |= part.has_main
        if part.furniture <= _LIKELY or part.has_main:
            holder.words += part.words
            holder.has_article |= part.has_article
    found = [(0, 0)]
    for part in parts[1:]:
        most = part.words >= _TEXT_WORDS and 10 * part.words >= 9 * parts[0].words
        wraps = part.furniture < _SURE and part.has_main or part.furniture == _LIKELY and (part.has_article or most)
        furniture, article = found[part.holder]
        section = part.furniture == _LIKELY and part.tag != "form" and article and part.words >= _TEXT_WORDS
        is_furniture = part.furniture > 0 and not wraps and not section
        found.append((furniture + is_furniture, article + (part.article and not is_furniture)))
    return found


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """Text, word count, link density, furniture and article containers of all blocks that have text."""
    blocks, pieces, linked = [], [], []
    parts = [_Part(0, "", 0, False)]  # the page itself, then its marked containers
    part = 0
    containers: list[tuple[str, int]] = []  # with the part around each
    opened = Counter()  # containers by tag
    in_link = False

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape(" ".join(linked)).split())
            blocks.append((text, words, min(1.0, links / words), part))
            parts[part].words += max(0, words - links)
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            add(html[at : mark.start()])
        at = mark.end()
        if not (tag := mark[4]):
            continue
        tag, ends = tag.lower(), bool(mark[3])
        if tag == "a":
            in_link = not ends
        elif tag in ("br", "td", "th", "img", "input", "option"):
            pieces.append(" ")
        elif tag in _BLOCKS:
            close()
            in_link = in_link and tag not in _CONTAINERS
            if tag not in _CONTAINERS:
                continue
            if not ends:
                containers.append((tag, part))
                opened[tag] += 1
                purpose = _purpose(tag, mark[5])
                if any(purpose):
                    parts.append(_Part(part, tag, *purpose))
                    part = len(parts) - 1
            elif opened[tag]:
                while containers:
                    name, part = containers.pop()
                    opened[name] -= 1
                    if name == tag:
                        break
    if at < len(html):
        add(html[at:])
    close()
    around = _containers_of_parts(parts)
    return [(*block, *around[part]) for *block, part in blocks]


def main_text(html: str | None) -> str:
    """The page's main text, one line per block."""
    blocks = text_blocks(html or "")
    tree = block_tree()
    sizes = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    kept = [
        b[0]
        for b, before, after in zip(blocks, sizes, sizes[2:])
        if is_main_text((b[1], b[2], *before, *after, b[3], b[4], len(NOTICE.findall(b[0]))), tree)
    ]
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``row`` (a struct of the input columns without the html) and ``text``: character references
    decoded, white space within a block as one space, blocks in page order joined by a line break.  A
    null or empty page, or one without main text, gives an empty string.  Pages are read whole.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(h.as_py()) for h in batch["text"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], texts], names=["row", "text"])

    rows = text_rows(pages, html)
    return rows.mapInArrow(extract, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
