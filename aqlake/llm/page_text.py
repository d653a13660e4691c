"""Main text of web pages by inference in a tree-structured graphical model.

A page becomes a tree of its elements and of the runs of text between them. Each node is
either content or not. How likely that is depends on the node's own features and on its
parent: the model has a probability table for each feature given the state, and one for
the state given the parent's. Both are learned from labelled pages. Messages passed up
and then down the tree (sum-product) give each run of text its exact marginal
probability, and the likely runs make up the page's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.labelled_pages import PAGES

# Elements inside a run of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text isn't shown, or is part of a control.
SILENT = frozenset("script style template head title noscript iframe object svg canvas select textarea button audio video map datalist".split())
# Stray end tags inside these don't end what is around them.
CLOSED = frozenset("template object select".split())
# What a head may hold; anything else begins the body.
HEAD = frozenset("html head base link meta title script style template noscript".split())
# An opening element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section main body".split())

# Words in class names, ids and roles, by the part of a page that they usually name.
ROLES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs toolbar skip",
    "advert": "ad ads adv advert adverts advertisement banner sponsor sponsored promo promotion affiliate outbrain taboola",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall toast dialog",
    "reader": "comment comments reply replies disqus respond",
    "side": "sidebar side aside related widget recommended recommendations trending popular teaser teasers",
    "edge": "header masthead footer foot copyright legal colophon logo branding contentinfo complementary",
    "share": "share sharing social follow tags tools actions meta",
    "text": "article content post story entry main text body copy prose",
    # These name parts of articles as often as parts beside them.
    "opinions": "review reviews discussion feedback response responses",
    "list": "links more",
}
ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}
ROLE_TAGS = {"nav": "menu", "aside": "side", "footer": "edge", "header": "edge", "form": "form", "dialog": "notice", "article": "text", "main": "text"}


@dataclass
class Node:
    parent: int
    tag: str
    role: str = "none"
    under: str = "none"  # role of the nearest element above that has one
    parts: list[str] = field(default_factory=list)
    linked: int = 0      # characters inside links, without white space around them
    content: bool = False

    @cached_property
    def text(self) -> str:
        """The whole text; ask only when the page has been read."""
        return " ".join("".join(self.parts).split())


# Parts that stay what they are, even around an element which looks like an article.
STICKY = frozenset({"reader", "advert", "notice", "side", "menu"})


def _role_below(above: Node) -> str:
    """The role that a node passes on to what it holds."""
    if above.under in STICKY and above.role in ("none", "text"):
        return above.under
    return above.role if above.role != "none" else above.under


def _settle_names(nodes: list[Node]) -> None:
    """Decide by their text and by what is around them what names with two meanings stand for.

    Opinions are the readers' if an article stands beside them, or if they hold comments, forms
    or several opinions and less than half of the page's text. A list of links is part of the
    article around it. A side part that holds an article with most of the text is a layout.
    """
    for node in nodes[1:]:
        node.under = _role_below(nodes[node.parent])
    # Of each node with all below it: characters outside links, those of them in articles, comments and forms,
    # opinions, and characters of the longest article.
    plain, article, marks, opinions, main = ([0] * len(nodes) for _ in range(5))
    # The nearest article part, the characters that have this one as theirs, and those of all articles around a node.
    owner, own, around = ([0] * len(nodes) for _ in range(3))
    for i, node in enumerate(nodes):
        owner[i] = i if node.role == "text" else owner[max(node.parent, 0)]
        if node.tag == "#text":
            plain[i] = max(len(node.text) - node.linked, 0)
            if node.under == "text":
                article[i] = plain[i]
                own[owner[i]] += plain[i]
        marks[i] = int(node.role in ("reader", "form"))
        opinions[i] = int(node.role == "opinions")
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        for sums in (plain, article, marks, opinions):
            sums[parent] += sums[i]
        main[parent] = max(main[parent], main[i], plain[i] if nodes[i].tag in ("article", "main") and nodes[i].role == "text" else 0)
    for i, node in enumerate(nodes[1:], 1):
        around[i] = around[node.parent] + own[node.parent]
        most = 2 * plain[i] > plain[0]
        if node.role == "opinions":
            beside = article[0] - article[i] - around[i]
            node.role = "reader" if beside > 0 or not most and (marks[i] or opinions[i] > 2) else "none"
        elif node.role == "list":
            node.role = "none" if most or _role_below(nodes[node.parent]) == "text" else "side"
        elif node.role not in ("none", "text", "reader") and 2 * main[i] > plain[0]:
            node.role = "none"
        node.under = _role_below(nodes[node.parent])


def _role(tag: str, attributes: dict[str, str | None]) -> str:
    if tag in ("html", "body"):
        return "none"  # their names list what the page has somewhere
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", " ".join(attributes.get(k) or "" for k in ("class", "id", "role"))).lower())
    found = [ROLE_OF[w] for w in words if w in ROLE_OF]
    # A page part that isn't content says more than a general word such as "content" beside it.
    return next((r for r in found if r != "text"), ROLE_TAGS.get(tag) or (found[0] if found else "none"))


class PageTree(HTMLParser):
    """Reads a page, whole or broken, into a list of nodes with parents before children."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page")]
        self.open: list[tuple[str, int]] = [("page", 0)]  # tag and its node; inline elements have the block's
        self.names: Counter = Counter()  # how many elements of each name are open
        self.silent = 0  # place among the open elements of the outermost one that isn't shown; 0 if there is none
        self.links = 0
        self.run: Node | None = None
        self.feed(html)
        self.close()
        _settle_names(self.nodes)

    def _enter(self, tag: str, node: int) -> None:
        self.open.append((tag, node))
        self.names[tag] += 1

    def _leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:self.silent or None]:
            self.links -= tag == "a"
            if tag not in INLINE:
                self.run = None
        self.names.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]
        if depth <= self.silent:
            self.silent = 0

    def _end_implied(self, tag: str) -> None:
        """End the open elements that can't hold the new one."""
        ended = ENDS.get(tag, set()) | {"p"}
        if not any(self.names[name] > 0 for name in ended):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in ended:
                self._leave(depth)
            elif name in SCOPES or name in SILENT:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        hidden = "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I)
        if self.silent and (tag == "body" or self.open[-1][0] == "head" and tag not in HEAD):
            self._leave(self.silent)
        if self.silent and tag not in VOID and tag not in INLINE:
            self._end_implied(tag)
        if self.silent:
            if tag not in VOID:
                self._enter(tag, self.open[-1][1])
            return
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in INLINE:
                self.run = None
            return
        if tag in SILENT or hidden:
            self.silent = len(self.open)
            self._enter(tag, self.open[-1][1])
            return
        if tag not in INLINE:
            self._end_implied(tag)
            self.run = None
            self.nodes.append(Node(self.open[-1][1], tag, _role(tag, attributes), content="data-keep" in attributes))
            self._enter(tag, len(self.nodes) - 1)
        else:
            self.links += tag == "a"
            self._enter(tag, self.open[-1][1])

    def handle_endtag(self, tag: str) -> None:
        if self.names[tag] <= 0:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                self._leave(depth)
                break
            if tag in INLINE and name not in INLINE:
                break  # a stray end of an inline element closes no block
            if name in CLOSED:
                break

    def handle_data(self, data: str) -> None:
        if self.silent and self.open[-1][0] == "head" and data.strip():
            self._leave(self.silent)
        if self.silent:
            return
        if self.run is None:
            if not data.strip():
                return
            self.run = Node(self.open[-1][1], "#text")
            self.nodes.append(self.run)
        self.run.parts.append(data)
        if self.links > 0:
            self.run.linked += len(data.strip())


def _features(node: Node, parent_tag: str) -> tuple[tuple[str, str], ...]:
    if node.tag != "#text":
        return ("tag", node.tag), ("role", node.role), ("under", node.under)
    text = node.text
    links = 4 * node.linked // max(len(text), 1)
    return ("in", parent_tag), ("below", node.under), ("links", str(min(links, 4))), ("length", "short" if len(text) < 32 else "medium" if len(text) < 256 else "long"), \
        ("mark", "copyright" if "©" in text else "none")


class PageModel:
    """Probability tables of the states, learned by counting in labelled pages."""

    def __init__(self, pages: Iterable[str], smoothing: float = 0.5) -> None:
        self.smoothing = smoothing
        self.seen: Counter = Counter()
        self.totals: Counter = Counter()
        self.kinds: dict[str, set[str]] = {}
        moves: Counter = Counter()
        for html in pages:
            nodes = PageTree(html).nodes
            self._label(nodes)
            for node in nodes[1:]:
                parent = nodes[node.parent]
                moves[parent.content, node.content] += 1
                for kind, value in _features(node, parent.tag):
                    self.seen[kind, value, node.content] += 1
                    self.totals[kind, node.content] += 1
                    self.kinds.setdefault(kind, set()).add(value)
        self.moves = [[math.log((moves[a, b] + 1) / (moves[a, False] + moves[a, True] + 2)) for b in (False, True)] for a in (False, True)]
        self.cache: dict[tuple[str, str], float] = {}

    @staticmethod
    def _label(nodes: list[Node]) -> None:
        """Text in a marked element is content; so is each element that holds such text only."""
        for node in nodes[1:]:
            node.content = node.content or node.parent > 0 and nodes[node.parent].content

    def _odds(self, kind: str, value: str) -> float:
        """Log-odds of content that one feature gives."""
        if (kind, value) not in self.cache:
            options = len(self.kinds.get(kind, ())) + 1
            rates = [(self.seen[kind, value, s] + self.smoothing) / (self.totals[kind, s] + self.smoothing * options) for s in (False, True)]
            known = value in self.kinds.get(kind, ())
            self.cache[kind, value] = math.log(rates[1] / rates[0]) if known else 0.0
        return self.cache[kind, value]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content, by one pass up the tree and one down."""
        own = [[0.0, 0.0]] + [[0.0, sum(self._odds(k, v) for k, v in _features(n, nodes[n.parent].tag))] for n in nodes[1:]]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            for state in (0, 1):
                message = _log_sum(self.moves[state][0] + own[i][0], self.moves[state][1] + own[i][1])
                up[i][state] = message
                own[nodes[i].parent][state] += message
        belief = [own[0][0], own[0][1] - 50.0]  # the page as a whole is more than its content
        beliefs = [belief]
        for i in range(1, len(nodes)):
            parent = beliefs[nodes[i].parent]
            rest = [parent[s] - up[i][s] for s in (0, 1)]
            mine = [own[i][b] + _log_sum(rest[0] + self.moves[0][b], rest[1] + self.moves[1][b]) for b in (0, 1)]
            top = max(mine)
            beliefs.append([mine[0] - top, mine[1] - top])
        return [1 / (1 + math.exp(min(b[0] - b[1], 700.0))) for b in beliefs]

    def main_text(self, html: str | None) -> str:
        """Content runs in page order, one a line, with single spaces inside."""
        nodes = PageTree(html or "").nodes
        return "\n".join(text for node, chance in zip(nodes, self.marginals(nodes)) if node.tag == "#text" and chance >= 0.5 and (text := node.text))


def _log_sum(a: float, b: float) -> float:
    top = max(a, b)
    return top + math.log1p(math.exp(min(a, b) - top))


def extract_pages(pages: DataFrame, labelled: Iterable[str] = PAGES, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, text``.

    Text inside a block is joined over inline markup, with character references decoded
    and white space as single spaces. Null, empty and wholly marginal pages give an empty
    text. Broken markup is read as far as it goes; very long pages are read whole.
    Repeated rows and null ids are kept as they are.
    """
    model = PageModel(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([model.main_text(h.as_py()) for h in part.column(part.num_columns - 1)], pa.string())],
                                                 ["page_id", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html")).mapInArrow(extract, f"page_id {id_type}, text string")
