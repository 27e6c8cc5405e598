"""The main text of web pages, by boosted trees over the nodes of the document tree.

Every element and every run of text is a node. The trees judge from its text density, links, depth,
siblings and attribute tokens how likely a node holds main text. The decoding then picks the likeliest
labelling in which a node with main text lies only under nodes with main text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from booksmith.llm import boosting
from booksmith.llm.page_samples import MAIN_MARK, sample_pages

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that part a text into blocks.
_BLOCK = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea
tfoot th thead title tr ul""".split())
#: Elements whose text is never shown.
_SILENT = frozenset("head noscript script style svg template title".split())
#: What can stand in a head; anything else ends it, as its end tag may be left out.
_IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
#: What an element ends by starting, and the elements that stop the search for it.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
         "th": ("td th", "tr table"), "option": ("option", "select"), "body": ("head", "html")}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    parent: int
    depth: int
    tokens: list[str]
    tag: str
    #: A text node's text; an element has none.
    text: list[str] | None = None
    children: list[int] = field(default_factory=list)
    is_main: bool = False


class PageTree(HTMLParser):
    """Builds the tree of a page, however badly its elements are closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, 0, [], "page")]
        self._open = [0]
        self._silent = 0
        self._run = -1
        self.feed(html)
        self.close()

    def _add(self, tag: str, tokens: list[str], text: list[str] | None = None) -> int:
        parent = self._open[-1]
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, tokens, tag, text))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def _close_down_to(self, position: int) -> None:
        for i in self._open[position:]:
            self._silent -= self.nodes[i].tag in _SILENT
        del self._open[position:]

    def _close(self, tags: tuple[str, ...] | list[str], barriers: tuple[str, ...] | list[str] = ()) -> None:
        for position in range(len(self._open) - 1, 0, -1):
            tag = self.nodes[self._open[position]].tag
            if tag in tags:
                return self._close_down_to(position)
            if tag in barriers:
                return None
        return None

    def _leave_head(self) -> None:
        if self.nodes[self._open[-1]].tag == "head":
            self._close_down_to(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent and tag not in _IN_HEAD:
            self._leave_head()
        if tag == "br":
            return self.handle_data(" ")
        if tag not in _BLOCK and tag not in _SILENT:
            # Inline markup belongs to the text around it; only links are counted.
            if tag == "a":
                self._link = True
            return None
        self._run, self._link = -1, False
        if tag in _BLOCK:
            self._close(("p",), ("article", "aside", "button", "div", "form", "li", "section", "table", "td"))
        if tag in _ENDS:
            ends, barriers = _ENDS[tag]
            self._close(ends.split(), barriers.split())
        if tag in _VOID:
            return None
        tokens = [tag]
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                tokens += [t.lower() for t in _TOKEN.findall(value or "")]
            elif name in ("hidden", "aria-hidden"):
                tokens.append("hidden")
        self._open.append(self._add(tag, tokens))
        self.nodes[-1].is_main = any(name == MAIN_MARK for name, _ in attrs)
        self._silent += tag in _SILENT
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif tag in _BLOCK or tag in _SILENT:
            self._run, self._link = -1, False
            self._close((tag,))

    _link = False

    def handle_data(self, data: str) -> None:
        if self._silent and data.strip():
            self._leave_head()
        if self._silent:
            return
        if self._run < 0:
            if not data.strip():
                return
            self._run = self._add("text", ["text"], [])
        self.nodes[self._run].text.append(data)
        if self._link:
            self.nodes[self._run].tokens.append(data)


@dataclass(frozen=True)
class PageModel:
    trees: boosting.BoostedTrees
    #: How strongly an attribute token or element name speaks for main text.
    evidence: dict[str, float]

    def main_text(self, pages: list[str | None]) -> list[str]:
        trees = [PageTree(p or "") for p in pages]
        rows = [node_features(t.nodes, self.evidence) for t in trees]
        chances = self.trees.predict(np.concatenate(rows)) if rows else np.zeros(0)
        ends = np.cumsum([len(r) for r in rows])
        return [" ".join(" ".join("".join(t.nodes[i].text).split()) for i in chosen(t.nodes, c) if t.nodes[i].text is not None)
                for t, c in zip(trees, np.split(chances, ends[:-1]) if rows else [], strict=True)]


def chosen(nodes: list[Node], chances: np.ndarray) -> list[int]:
    """The nodes with main text in the likeliest labelling that has none below a node without."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    # What labelling the whole subtree is worth against leaving it out; parents come before children.
    gain = np.log(chances / (1 - chances)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    kept = [gain[0] > 0]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and gain[i] > 0)
    return [i for i, k in enumerate(kept) if k]


def node_features(nodes: list[Node], evidence: dict[str, float]) -> np.ndarray:
    """One row per node of a page."""
    count = len(nodes)
    size, linked, stops, below = [0] * count, [0] * count, [0] * count, [1] * count
    before, total = [0] * count, 0
    for i, n in enumerate(nodes):
        before[i] = total
        if n.text is not None:
            size[i] = sum(map(len, n.text))
            linked[i] = sum(map(len, n.tokens[1:]))
            stops[i] = sum(t.count(".") + t.count(",") for t in n.text)
            total += size[i]
    for i in range(count - 1, 0, -1):
        p = nodes[i].parent
        size[p] += size[i]
        linked[p] += linked[i]
        stops[p] += stops[i]
        below[p] += below[i]
    path = [(0.0, 0.0)] * count
    rows = []
    for i, n in enumerate(nodes):
        p = max(n.parent, 0)
        own = [evidence.get(t, 0.0) for t in n.tokens] if n.text is None else [0.0]
        low, high = min(own, default=0.0), max(own, default=0.0)
        path[i] = min(low, path[p][0]), max(high, path[p][1])
        siblings = len(nodes[p].children) or 1
        rows.append((low, high, *path[p], n.depth, math.log1p(size[i]), linked[i] / max(1, size[i]), size[i] / below[i], math.log(below[i]),
                     size[i] / max(1, total), siblings, size[i] / max(1, size[p]), math.log1p(size[p] / siblings), linked[p] / max(1, size[p]),
                     stops[i] / max(1, size[i]), before[i] / max(1, total), n.text is not None))
    return np.array(rows, dtype=float)


def fit(count: int = 1000, seed: int = 7) -> PageModel:
    """Trains on generated pages of many layouts, whose main text is known; see `page_samples`."""
    trees = [PageTree(p).nodes for p in sample_pages(count, seed)]
    seen: dict[str, list[int]] = {}
    for nodes in trees:
        for i in range(len(nodes) - 1, 0, -1):
            n = nodes[i]
            n.is_main |= n.text is not None and nodes[n.parent].is_main and not nodes[n.parent].text
            # An element above main text has main text itself.
            nodes[n.parent].is_main |= n.is_main
            if n.text is None:
                for t in set(n.tokens):
                    seen.setdefault(t, [1, 1])[n.is_main] += 1
    evidence = {t: math.log(main / other) for t, (other, main) in seen.items()}
    rows = np.concatenate([node_features(nodes, evidence) for nodes in trees])
    truth = np.array([n.is_main for nodes in trees for n in nodes], dtype=float)
    return PageModel(boosting.fit(rows, truth, trees=60, depth=5), evidence)


def main_text(html: Column | str, model: PageModel) -> Column:
    """The main text of each whole page, blocks in page order parted by one blank.

    Character references are decoded and white space inside a block becomes one blank. A null page, an
    empty one and one without main text give the empty text.
    """
    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            texts: list[str] = []
            for first in range(0, len(pages), 64):
                texts += model.main_text(pages.slice(first, 64).to_pylist())
            yield pa.array(texts, pa.string())

    return extracted(html)
