"""Web pages as trees of blocks, with the features that tell articles from what surrounds them."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("button head iframe math noscript object option script select style svg template textarea title".split())
# An element ends when one of the first set starts inside it, unless one of the second lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "body": ({"head"}, set()),
}

# Words in tags, classes, ids and roles that name what is not the article.
AROUND = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside author banner banners bio breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus feedback "
    "footer footnav form gdpr header hidden links login masthead menu menus meta modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination paywall popup privacy promo promoted promotion recommended register related replies reply respond responses "
    "search share sharing shop sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toc toolbar tracking "
    "warning widget widgets".split()
)
# Words that name the article or its parts.
WITHIN = frozenset("article articlebody body content entry main post story text".split())
MAIN = frozenset(("article", "main", "articlebody"))

FEATURES = (
    "main", "around", "within", "leaf", "depth", "characters", "share", "linked", "marks", "in_paragraphs", "density",
    "leaves", "siblings", "place", "sibling_share", "start",
)

@lru_cache(maxsize=10_000)
def _names(value: str) -> frozenset[str]:
    """Lower-case words of an attribute value, without those that follow has, no or with."""
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)
    return frozenset(w.lower() for i, w in enumerate(words) if not i or words[i - 1].lower() not in ("has", "no", "with", "without"))


class PageTree(HTMLParser):
    """Blocks of a page in page order; runs of text are leaves with a block as parent.

    Lists run in parallel, one entry per node: ``parent`` (-1 at the top), ``texts``
    (None for blocks), ``linked`` (characters in links), ``tags`` and ``words``.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.texts, self.linked, self.tags, self.words = [-1], [None], [0], [""], [frozenset()]
        self.open, self.hidden, self.in_link = [0], 0, False
        self.run, self.run_linked = [], 0
        self.counts: dict[str, int] = {}
        self.feed(page)
        self.close()
        self._end_run()

    def _add(self, text: str | None, linked: int, tag: str, words: frozenset[str]) -> None:
        for values, value in zip((self.parent, self.texts, self.linked, self.tags, self.words), (self.open[-1], text, linked, tag, words)):
            values.append(value)

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self._add(text, min(self.run_linked, len(text)), "", frozenset())
        self.run, self.run_linked = [], 0

    def _leave(self) -> None:
        tag = self.tags[self.open.pop()]
        self.counts[tag] -= 1
        self.hidden -= tag in HIDDEN

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag == "a":
            self.in_link = True
        named = frozenset().union(*(_names(v) for k, v in attrs if v and k in ("class", "id", "role", "itemprop")))
        named |= {"hidden"} if any(k == "hidden" for k, _ in attrs) else set()
        if tag in EMPTY or tag in INLINE and not named & AROUND:
            return
        self._end_run()
        if tag not in INLINE:
            self.in_link = False
            if self.tags[self.open[-1]] == "p":
                self._leave()
        ends, within = ENDED_BY.get(tag, ((), ()))
        if any(self.counts.get(t) for t in ends):
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.tags[self.open[i]] in ends or self.tags[self.open[i]] in within), 0)
            if self.tags[self.open[at]] in ends:
                while len(self.open) > at:
                    self._leave()
        self._add(None, 0, tag, frozenset() if tag in ("html", "body") else named | {tag})
        self.open.append(len(self.parent) - 1)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.counts.get(tag) and (tag not in INLINE or self.tags[self.open[-1]] == tag):
            self._end_run()
            while self.tags[self.open[-1]] != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            self.run_linked += len(data) if self.in_link else 0


def _spread(own: np.ndarray, parent: np.ndarray, levels: list[np.ndarray], combine: np.ufunc) -> np.ndarray:
    """Hand values down: each node combines its own with that of its parent."""
    own = own.copy()
    for nodes in levels[1:]:
        own[nodes] = combine(own[nodes], own[parent[nodes]])
    return own


def _gather(own: np.ndarray, parent: np.ndarray, levels: list[np.ndarray], combine: np.ufunc) -> np.ndarray:
    """Hand values up: each node combines its own with those of its children."""
    own = own.copy()
    for nodes in levels[:0:-1]:
        combine.at(own, parent[nodes], own[nodes])
    return own


class PageNodes:
    """Nodes of several pages in one run of arrays, with their features."""

    def __init__(self, pages: list[str]):
        trees = [PageTree(page) for page in pages]
        self.bounds = np.concatenate(([0], np.cumsum([len(tree.parent) for tree in trees]))).astype(np.int64)
        self.page = np.repeat(np.arange(len(trees)), np.diff(self.bounds))
        self.texts = [text for tree in trees for text in tree.texts]
        parent = np.array([p for tree in trees for p in tree.parent], dtype=np.int64)
        self.parent = np.where(parent < 0, -1, parent + self.bounds[self.page])
        depth = [0] * len(parent)
        for node, above in enumerate(self.parent.tolist()):
            depth[node] = depth[above] + 1 if above >= 0 else 0
        self.depth = np.array(depth)
        order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)
        words = [w for tree in trees for w in tree.words]
        self.named = {name: np.array([bool(w & group) for w in words]) for name, group in (("around", AROUND), ("within", WITHIN), ("main", MAIN))}
        self.linked = np.array([n for tree in trees for n in tree.linked], dtype=np.int64)
        self.paragraph = np.array([tag == "p" for tree in trees for tag in tree.tags])

    def features(self) -> np.ndarray:
        """One row per node; columns as in FEATURES."""
        sizes = np.array([len(text) if text else 0 for text in self.texts])
        leaf = np.array([text is not None for text in self.texts])
        marks = np.array([sum(map(text.count, ".,;:!?")) if text else 0 for text in self.texts])
        inside = {name: _spread(flags, self.parent, self.levels, np.logical_or) for name, flags in self.named.items()}
        in_paragraph = _spread(self.paragraph, self.parent, self.levels, np.logical_or)
        inside_main = _spread(self.named["main"] & ~inside["around"], self.parent, self.levels, np.logical_or)
        above_main = _gather(self.named["main"] & ~inside["around"], self.parent, self.levels, np.logical_or)
        has_main = above_main[self.bounds[self.page]]
        total, linked, marked, paragraphs, around, leaves, nodes = (
            _gather(values.astype(np.int64), self.parent, self.levels, np.add)
            for values in (sizes, self.linked, marks, sizes * in_paragraph, sizes * inside["around"], leaf, np.ones_like(sizes))
        )
        above = np.maximum(self.parent, 0)
        siblings = np.bincount(above[self.parent >= 0], minlength=len(above))[above]
        before = np.cumsum(sizes) - sizes
        whole, some = np.maximum(total[self.bounds[self.page]], 1), np.maximum(total, 1)
        # Places among siblings: nodes come in page order, so a stable sort by parent lines them up.
        order = np.argsort(self.parent, kind="stable")
        first = np.searchsorted(self.parent[order], self.parent[order], side="left")
        place = np.empty(len(order))
        place[order] = np.arange(len(order)) - first
        columns = {
            "main": np.select([inside_main & (around < some), above_main, has_main], [2, 1, -1], 0),
            "around": around / some,
            "within": inside["within"] & (around < some),
            "leaf": leaf,
            "depth": self.depth,
            "characters": np.log1p(total),
            "share": total / whole,
            "linked": linked / some,
            "marks": marked / some,
            "in_paragraphs": paragraphs / some,
            "density": total / nodes,
            "leaves": np.log1p(leaves),
            "siblings": siblings,
            "place": place / np.maximum(siblings, 1),
            "sibling_share": total / np.maximum(total[above], 1),
            "start": (before - before[self.bounds[self.page]]) / whole,
        }
        return np.stack([columns[name].astype(np.float64) for name in FEATURES], axis=1)

    def marked_leaves(self) -> np.ndarray:
        """Whether each node is text of an article that its page marks as such."""
        around = _spread(self.named["around"], self.parent, self.levels, np.logical_or)
        inside = _spread(self.named["main"] & ~around, self.parent, self.levels, np.logical_or) & ~around
        return inside & np.array([text is not None for text in self.texts])

    def labels(self, wanted: np.ndarray) -> np.ndarray:
        """1 for nodes that hold a wanted leaf, 0 for others, -1 for nodes without text and pages without a wanted leaf."""
        holds = _gather(wanted, self.parent, self.levels, np.logical_or)
        some = _gather(np.array([text is not None for text in self.texts]), self.parent, self.levels, np.logical_or)
        return np.where(some & holds[self.bounds[self.page]], holds.astype(np.int64), -1)

    def kept_leaves(self, worth: np.ndarray) -> np.ndarray:
        """Places of the texts in the best choice of nodes, in page order.

        ``worth`` is the log-odds of each node.  A node can only be chosen with
        its parent, so no text stays inside a block that goes, and no block stays
        for worthless contents.  Of all such choices, this one has the highest sum.
        """
        best = worth.copy()
        for nodes in self.levels[:0:-1]:
            np.add.at(best, self.parent[nodes], np.maximum(best[nodes], 0))
        kept = _spread(best > 0, self.parent, self.levels, np.logical_and)
        return np.array([node for node in np.flatnonzero(kept) if self.texts[node] is not None], dtype=np.int64)
