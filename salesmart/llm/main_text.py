"""Main text of web pages: boosted trees score every element, a tree decoder picks consistent ones.

The trees are trained on a bounded sample of the pages themselves. There, elements whose tag, class
or id says what they are (an article, a menu, comments) give the labels; in a copy of every example
these names are hidden, so that the trees also learn from text density, links, depth and siblings
and can judge pages that name nothing. Every class and id also gets a weight of its own: how often
its elements were main text in the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.boosting import BoostedTrees

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn del em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style template noscript svg iframe object button select textarea option".split())
# Anything else ends an open head, whose end tag is optional.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# An opening tag ends an open element of these kinds, unless one of the second kinds lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote dl div fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main nav ol p pre section table ul".split())
MAIN_NAMES = frozenset("article main content post entry story text".split())
OTHER_NAMES = frozenset("nav footer aside header menu sidebar ad ads advert advertisement banner cookie notice comment "
                        "comments reply replies breadcrumb breadcrumbs related promo sponsored share social newsletter "
                        "subscribe popup modal widget login search form".split())
# With one of these words, a class such as has-sidebar or comments-open tells a state, not what the element is.
STATES = frozenset("has no not is with without open opened closed enabled disabled allowed active on off show shown hide "
                   "hidden supports".split())
NAME = re.compile(r"[a-z]+")
TOKEN_SLOTS = 2 ** 14
SPACE = re.compile(r"\s+")
FEATURES = 18
PAGES_AT_ONCE = 100
NAMED = [0, 1, 2, 3, 16, 17]


class Page(HTMLParser):
    """Elements of a page in document order, with the text runs that each holds directly."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["#page"], [0], [frozenset()]
        self.tokens = [[]]
        self.open, self.runs, self.block = [0], [], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE and tag != "br":
            self.block += 1
        if tag not in IN_HEAD:
            self._end({"head"}, {"template", "title"} if tag == "body" else {"noscript", "template", "title"})
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"button", "table", "td", "th"})
        elif tag in CLOSES:
            self._end(*CLOSES[tag])
        if tag in VOID:
            return
        # The names of body and html are about the whole page.
        words = [] if tag in ("body", "html") else " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        parts = [part for part in map(NAME.findall, words) if STATES.isdisjoint(part)]
        self.tags.append(tag)
        self.tokens.append([crc32(w.encode("utf-8", "replace")) % TOKEN_SLOTS for w in words])
        self.parents.append(self.open[-1])
        self.names.append(frozenset([tag, *chain.from_iterable(parts)]))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self.open.pop()
        self.runs.append((self.open[-1], self.block, data))

    def _end(self, tags: set, within: set) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return


def features(page: Page, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of the page's elements, and the characters in each one's subtree.

    ``weights`` has the learned weight of each slot for classes and ids.
    """
    n, parents = len(page.tags), page.parents
    own, links, pieces, marks = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    for node, _, text in page.runs:
        text = text.strip()
        own[node] += len(text)
        pieces[node] += bool(text)
        marks[node] += sum(map(text.count, ".,;:!?"))
    hidden, main, other, linked, depth = ([0] * n for _ in range(5))
    children, place = [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        hidden[i] = hidden[up] or page.tags[i] in HIDDEN
        linked[i] = linked[up] or page.tags[i] == "a"
        depth[i] = depth[up] + 1
        place[i], children[up] = children[up], children[up] + 1
    hidden = np.array(hidden, dtype=bool)
    own[hidden] = 0
    links[:] = np.where(linked, own, 0)
    total, linked_total, nodes, parts, marked = own.copy(), links, np.ones(n), pieces, marks
    for i in range(n - 1, 0, -1):
        up = parents[i]
        for column in (total, linked_total, nodes, parts, marked):
            column[up] += column[i]
    for i in range(1, n):
        up, names = parents[i], page.names[i]
        if page.tags[i] == "form" and 2 * total[i] > total[0]:
            names = names - {"form"}  # it encloses the page rather than some fields
        # How near the closest ancestor is that names itself as main text, or as something else.
        main[i] = 1.0 if names & MAIN_NAMES else 0.9 * main[up]
        other[i] = 1.0 if names & OTHER_NAMES else 0.9 * other[up]
    up = np.array(parents)
    told = np.array([weights[slots].mean() if slots else 0.0 for slots in page.tokens])
    main, other, children = np.array(main, dtype=float), np.array(other, dtype=float), np.array(children)
    rows = np.stack([
        main, other, main[up], other[up],
        np.log1p(own), np.log1p(total), linked_total / (total + 1), total / nodes, marked / (total + 1),
        np.array(depth), np.array(place), children, children[up], total / (total[up] + 1),
        total / (parts + 1), np.arange(n) / n, told, told[up],
    ], axis=1)
    return rows, np.where(hidden, 0, total)


def named_labels(rows: np.ndarray) -> np.ndarray:
    """1 for elements under main text by name; without names, for long text with few links."""
    main, other, dense = rows[:, 0], rows[:, 1], (rows[:, 5] > np.log1p(80)) & (rows[:, 6] < 0.3)
    return np.where((main == 0) & (other == 0), dense, main > other).astype(float)


def token_weights(pages: list[Page]) -> np.ndarray:
    """Per slot: how much more often than others the elements with its classes or ids are main text, from -1 to 1."""
    count, main = np.zeros(TOKEN_SLOTS), np.zeros(TOKEN_SLOTS)
    for page in pages:
        rows, totals = features(page, count * 0)
        for slots, label, total in zip(page.tokens, named_labels(rows), totals):
            if total:
                np.add.at(count, slots, 1)
                np.add.at(main, slots, label)
    return (main - count * (main.sum() / max(count.sum(), 1))) / (count + 10)


def train(htmls: list[str]) -> tuple[BoostedTrees, np.ndarray]:
    """Trees fitted to the elements of pages: as they are, without names, and with names swapped; and token weights.

    The last teaches that a name outweighs looks: what reads like an article but is named as
    comments is not main text.
    """
    pages = [Page(html) for html in htmls]
    weights = token_weights(pages)
    rows = np.concatenate([np.zeros((1, FEATURES)), *[features(page, weights)[0] for page in pages]])
    labels, unnamed = named_labels(rows), rows.copy()
    unnamed[:, NAMED] = 0
    named = rows[:, 0] != rows[:, 1]
    swapped = rows[named]
    swapped[:, NAMED] = swapped[:, [1, 0, 3, 2, 16, 17]] * [1, 1, 1, 1, -1, -1]
    trees = BoostedTrees().fit(np.concatenate([rows, unnamed, swapped]), np.concatenate([labels, labels, 1 - labels[named]]))
    return trees, weights


def choose(parents: list[int], gains: list[float]) -> list[bool]:
    """The elements to keep, with the largest total gain among consistent choices.

    On every path from the root, elements are first outside the main text, then inside, then cut out
    of it; nothing below a cut element is kept.
    """
    n = len(parents)
    outside, inside = [0.0] * n, list(gains)
    for i in range(n - 1, 0, -1):
        up = parents[i]
        outside[up] += max(outside[i], inside[i])
        inside[up] += max(inside[i], 0.0)
    kept, cut = [inside[0] > outside[0]] + [False] * (n - 1), [False] * n
    for i in range(1, n):
        up = parents[i]
        kept[i] = inside[i] >= 0 if kept[up] else not cut[up] and inside[i] > outside[i]
        cut[i] = cut[up] or (kept[up] and not kept[i])
    return kept


def text_of(page: Page, kept: np.ndarray) -> str:
    """Text of the kept elements: blocks in page order, white space and joints as single spaces."""
    blocks, last = [], None
    for node, block, text in page.runs:
        if kept[node]:
            if block != last:
                blocks.append([])
                last = block
            blocks[-1].append(text)
    texts = (SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return " ".join(t for t in texts if t)


def extract(htmls: list[str | None], trees: BoostedTrees, weights: np.ndarray) -> list[str]:
    """The main text of each page; the trees score the elements of all pages together."""
    pages = [Page(html or "") for html in htmls]
    rows, totals = zip(*(features(page, weights) for page in pages))
    shown = np.concatenate(totals)
    gains = trees.log_odds(np.concatenate(rows)) * np.log1p(shown)
    # Links and emphasis go with the text around them, unless named as something else.
    gains[[tag in INLINE and not names & OTHER_NAMES for page in pages for tag, names in zip(page.tags, page.names)]] = 0
    gains[shown == 0] = -1
    parts = np.split(gains, np.cumsum([len(r) for r in rows])[:-1])
    return [text_of(page, choose(page.parents, part.tolist())) for page, part in zip(pages, parts)]


def extract_main_text(pages: DataFrame, *, id: str = "page_id", url: str = "url", html: str = "html",
                      sample_pages: int = 300, sample_chars: int = 50_000) -> DataFrame:
    """Per row of ``pages``: id, url, text (empty if there is none), n_chars.

    The trees are fitted to at most ``sample_pages`` pages of at most ``sample_chars`` characters.
    Null pages have no text. Repeated rows give equal texts; an empty table gives an empty result.
    """
    # Pages are chosen by hash alone, so that only those few are sent to the Spark driver.
    short = pages.where(F.length(html) <= sample_chars).select(F.col(html).alias("html"), F.xxhash64(html).alias("hash"))
    hashes = [r.hash for r in short.select("hash").distinct().orderBy("hash").limit(sample_pages).collect()]
    sample = short.where(F.col("hash").isin(hashes)).groupBy("hash").agg(F.first("html").alias("html")).collect()
    shared = pages.sparkSession.sparkContext.broadcast(train([r.html for r in sorted(sample, key=lambda r: r.hash)]))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            texts = [t for at in range(0, len(values), PAGES_AT_ONCE)
                     for t in extract(values.iloc[at:at + PAGES_AT_ONCE].tolist(), *shared.value)]
            yield pd.Series(texts, dtype=object)

    return (pages.select(F.col(id), F.col(url), main_text(F.col(html)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
