"""Extract the main text of web pages with a tree-structured graphical model.

The block elements of a page form a tree.  Each frames the page, is part of the main
text or of something else, which its own features and its parent suggest.  Messages passed
from the leaves to the root and back give the exact probability of each block, all
others taken into account.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled_pages import labelled_pages

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SILENT = frozenset("button form iframe noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end when one of their kind begins, up to the element that holds them all.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
PARAGRAPH_HOLDERS = frozenset("article aside blockquote body button dd details div fieldset figure footer form header li main nav "
                              "section table td th".split())
# An element frames the page, begins or lies inside the main text, or begins or lies inside anything else.
KINDS = FRAME, MAIN, MAIN_INSIDE, OTHER, OTHER_INSIDE = range(5)
_NAME = re.compile(r"[a-z]+")


_SIZES = [f"size {int(math.log10(size + 1) * 2)}" for size in range(1000)]
_LINKS = {None: "no text", 0: "text", 1: "links"}


class PageTree(HTMLParser):
    """The block elements of a page, parents first, and its runs of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marked = [-1], ["html"], [()], [False]
        self.chars, self.linked = [0], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._silent, self._links, self._fresh = 0, 0, True
        self.feed(html)
        self.close()

    def _close(self, place: int) -> None:
        for tag, _ in self._open[place:]:
            self._silent -= tag in SILENT
            self._links -= tag == "a"
            self._fresh |= tag not in INLINE
        del self._open[place:]

    def _end_implied(self, ended: set[str], holders: set[str]) -> None:
        found = None
        for place in range(len(self._open) - 1, 0, -1):
            tag = self._open[place][0]
            if tag in holders:
                break
            if tag in ended:
                found = place
        if found is not None:
            self._close(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body", "head"):
            return
        if tag in ENDED_BY:
            self._end_implied(*ENDED_BY[tag])
        elif tag not in INLINE:
            self._end_implied({"p"}, PARAGRAPH_HOLDERS)
        node = self._open[-1][1]
        if tag in INLINE:
            if tag == "br" and self.blocks and not self._fresh:
                self.blocks[-1][1].append(" ")
        else:
            self._fresh = True
            if tag not in VOID:
                given = dict(attrs)
                self.parents.append(node)
                self.tags.append(tag)
                names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
                self.names.append(tuple(sorted({f"name {name}" for name in _NAME.findall(names)})))
                self.marked.append("data-main" in given or (self.marked[node] and "data-other" not in given))
                self.chars.append(0)
                self.linked.append(0)
                node = len(self.tags) - 1
        if tag not in VOID:
            self._open.append((tag, node))
            self._silent += tag in SILENT
            self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place][0] == tag:
                self._close(place)
                return

    def handle_data(self, data: str) -> None:
        if self._silent:
            return
        node = self._open[-1][1]
        if self._fresh or not self.blocks or self.blocks[-1][0] != node:
            if not data.strip():
                return
            self.blocks.append((node, []))
            self._fresh = False
        self.blocks[-1][1].append(data)
        self.chars[node] += len(data)
        self.linked[node] += len(data) if self._links else 0

    def features(self, node: int, sized: bool = True) -> tuple[str, ...]:
        """Tag, names, how much of its own text is links and, if ``sized``, how long that is."""
        size = self.chars[node]
        links = round(self.linked[node] / size) if size else None
        known = ("tag " + self.tags[node], _LINKS[links], *(self.names[node] or ("unnamed",)))
        return (_SIZES[min(size, 999)], *known) if sized else known

    def twins(self) -> list[int]:
        """For each element the first one like it: elements without others inside that share parent, tag, names and links.

        The items of a list say little more than one of them, so they count as one.
        """
        holds = set(self.parents)
        first: dict[tuple, int] = {}
        return [node if node in holds else first.setdefault((self.parents[node], *self.features(node, sized=False)), node)
                for node in range(len(self.tags))]


def _scaled(values: list[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values]


@dataclass
class MainTextModel:
    """Log probability of each feature for every kind of element, and of each kind under every kind of parent."""

    features: dict[str, list[float]]
    children: list[list[float]]

    def marginals(self, page: PageTree) -> list[float]:
        """Probability of each block element to be main text, by messages up and down the tree."""
        twins = page.twins()
        nodes = [node for node in range(1, len(twins)) if twins[node] == node]
        count = Counter(twins)
        sums = [[0.0] * len(KINDS) for _ in twins]
        for node in range(1, len(twins)):
            own = sums[twins[node]]
            for feature in page.features(node):
                for kind, log in enumerate(self.features.get(feature, ())):
                    own[kind] += log
        # What a node and everything below it say about the node's kind; twins speak with one voice.
        below = [[float(kind == FRAME) for kind in KINDS]] + [[]] * (len(twins) - 1)
        for node in nodes:
            below[node] = _scaled([math.exp(max((x - max(sums[node])) / count[node], -50.0)) for x in sums[node]])
        upward = [[1.0] * len(KINDS)] * len(twins)
        for node in reversed(nodes):
            upward[node] = [sum(c * b for c, b in zip(row, below[node])) for row in self.children]
            parent = page.parents[node]
            below[parent] = _scaled([b * u for b, u in zip(below[parent], upward[node])])
        # The parent's belief without this node's own message is what the rest of the page says.
        belief = [below[0]] + [[]] * (len(twins) - 1)
        for node in nodes:
            rest = [b / u for b, u in zip(belief[page.parents[node]], upward[node])]
            belief[node] = _scaled([own * sum(r * row[k] for r, row in zip(rest, self.children))
                                    for k, own in enumerate(below[node])])
        return [belief[twin][MAIN] + belief[twin][MAIN_INSIDE] for twin in twins]


def _kinds(page: PageTree) -> list[int]:
    """Kinds of a labelled page's elements: those around marked ones are frames, the rest is other matter."""
    kinds = [MAIN if marked else OTHER for marked in page.marked]
    kinds[0] = FRAME
    for node in range(len(kinds) - 1, 0, -1):
        if kinds[node] != OTHER and not page.marked[page.parents[node]]:
            kinds[page.parents[node]] = FRAME
    inside = {MAIN: MAIN_INSIDE, OTHER: OTHER_INSIDE}
    return [inside[kind] if kind in inside and kinds[page.parents[node]] == kind else kind for node, kind in enumerate(kinds)]


def train_model(pages: list[str]) -> MainTextModel:
    """Count features and parent-child pairs in labelled pages; a half is added to each count."""
    seen: list[Counter] = [Counter() for _ in KINDS]
    pairs = [[0.5] * len(KINDS) for _ in KINDS]
    for html in pages:
        page = PageTree(html)
        kinds = _kinds(page)
        for node, twin in enumerate(page.twins()):
            if not node or twin != node:
                continue
            seen[kinds[node]].update([*page.features(node), None])
            pairs[kinds[page.parents[node]]][kinds[node]] += 1
    features = set().union(*seen) - {None}
    logs = {f: [math.log((own[f] + 0.5) / (own[None] + 1)) for own in seen] for f in features}
    return MainTextModel(logs, [_scaled(row) for row in pairs])


def extract(html: str | None, model: MainTextModel) -> str:
    """The main text: its blocks in page order, white space made single, with an empty line between blocks."""
    if not html:
        return ""
    page = PageTree(html)
    main = model.marginals(page)
    blocks = (" ".join("".join(parts).split()) for node, parts in page.blocks if main[node] > 0.5)
    return "\n\n".join(block for block in blocks if block)


def main_text(html: str | Column, model: MainTextModel) -> Column:
    """The main text of an html column; empty for NULL, for empty pages and where no block is main text."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: extract(page, model))

    return texts(html)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = pages.select("page_id", "url", main_text("html", train_model(labelled_pages())).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
