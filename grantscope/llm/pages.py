"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block element is a node that is either part of the main text or not.
A node's evidence is what can be seen of it: its tag and that around it, the
words of its class, id and role, the share of its text that is links, and whether
it is a row of alike posts.  Potentials between parent and child say how often a
child belongs to the same side as its parent.  Messages passed up from the leaves and down from the root
(sum-product) give each node's exact marginal, and the text of nodes that are
more likely main text than not is kept.  All potentials are counted on
labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.layouts import labelled_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within the text of the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img"
    " math semantics maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Elements whose text is never shown as part of the page.
UNSEEN = frozenset("title script style noscript template svg foreignobject annotation annotation-xml iframe object audio video canvas".split())
#: Elements that end an open drawing, since none of them can stand in it.
AFTER_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var"
    " article aside footer form header main nav section".split()
)
#: Elements that a head can hold; any other one, or text, ends it, since both ``</head>`` and ``<body>`` may be left out.
HEAD = frozenset("title meta link base script style noscript template".split())
#: Opening one of these ends an open element of the named kinds, unless a container stands between them.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
} | {x: {"p"} for x in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CONTAINERS = frozenset("ul ol dl table article section div body main aside nav blockquote button select".split())
#: So many children with the usual names are added to those counted, so that one name says little about the parent.
SMOOTHING = 500
#: Characters in the line that names the author of a comment.
BYLINE = 60
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(NamedTuple):
    """Block elements in page order and the runs of text between their boundaries."""

    parents: list[int]
    features: list[set[str]]
    labels: list[str | None]
    runs: list[tuple[int, list[str]]]


class _Reader(HTMLParser):
    """Collects block elements, their evidence and their text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.labels = [-1], [{"tag page"}], ["main"]
        self.runs: list[tuple[int, list[str]]] = [(0, [])]
        self.linked: list[int] = [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unseen: list[tuple[str, int]] = []  # each with the number of elements open around it
        self.links = 0
        self.head = False

    def _break(self) -> None:
        if self.runs[-1][1]:
            self.runs.append((self.open[-1][1], []))
        else:
            self.runs[-1] = (self.open[-1][1], self.runs[-1][1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "head":
            self.head = True
            return
        if tag == "body":
            self.unseen.clear()
        while self.unseen and self.unseen[-1][0] == "svg" and tag in AFTER_SVG:
            self.unseen.pop()
        if not self.unseen and tag not in HEAD:
            self.head = False
        if tag == "br":
            self.handle_data(" ")
        if tag in UNSEEN:
            self.unseen.append((tag, len(self.open)))
            return
        if tag in VOID:
            if tag == "hr":
                self._break()
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag in ENDS:
            around = self.unseen[-1][1] if self.unseen else 1
            for at in range(len(self.open) - 1, around - 1, -1):
                if self.open[at][0] in ENDS[tag]:
                    del self.open[at:]
                    break
                if self.open[at][0] in CONTAINERS:
                    break
        found = dict(attrs)
        names = {f"tag {tag}", f"{tag} in {self.open[-1][0]}"}
        for key in ("class", "id", "role", "itemprop"):
            names |= {f"name {x.lower().removesuffix('s')}" for x in NAME_PARTS.findall(found.get(key) or "")}
        if "hidden" in found or "display:none" in (found.get("style") or "").replace(" ", ""):
            names.add("name hidden")
        self.parents.append(self.open[-1][1])
        self.names.append(names)
        self.labels.append(found.get("data-region"))
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.links = 0
        if not self.unseen:
            self._break()

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.head = False
        elif tag in UNSEEN:
            for at in range(len(self.unseen) - 1, -1, -1):
                if self.unseen[at][0] == tag:
                    del self.open[self.unseen[at][1] :], self.unseen[at:]
                    break
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in VOID:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    # Unseen elements that were left open end with what is around them.
                    self.unseen = [x for x in self.unseen if x[1] <= at]
                    self.links = 0
                    if not self.unseen:
                        self._break()
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen and data.strip(" \t\n\f\r"):
            self.head = False
        if not self.unseen and not self.head:
            self.runs[-1][1].append(data)
            if self.links:
                self.linked[self.open[-1][1]] += len(data)


def _posts(reader: _Reader) -> set[int]:
    """Elements that hold several of one kind, each a short first line without a heading and text after it, as readers' comments do."""
    count, first = [0] * len(reader.parents), [(0, False)] * len(reader.parents)
    for node, texts in reversed(reader.runs):
        if size := len("".join(texts).strip()):
            heading = any(f"tag h{n}" in reader.names[node] for n in range(1, 7))
            while node > 0:
                count[node] += 1
                first[node] = size, heading
                node = reader.parents[node]
    kinds: dict[tuple[int, frozenset[str]], int] = Counter()
    for node in range(1, len(count)):
        size, heading = first[node]
        if count[node] > 1 and size <= BYLINE and not heading and not reader.names[node] & {"tag tr", "tag table", "tag dl"}:
            kinds[reader.parents[node], frozenset(reader.names[node])] += 1
    return {parent for (parent, _), times in kinds.items() if times > 1 and parent}


def read_page(html: str) -> Page:
    """Parse a page, however broken its markup; elements left open end with their container."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    length = [0] * len(reader.parents)
    for node, texts in reader.runs:
        length[node] += sum(map(len, texts))
    for node in range(len(length) - 1, 0, -1):
        length[reader.parents[node]] += length[node]
        reader.linked[reader.parents[node]] += reader.linked[node]
    for names, size, linked in zip(reader.names, length, reader.linked):
        if size:
            names.add(f"links {min(2, int(3 * linked / size))}")
    for node in _posts(reader):
        reader.names[node].add("posts")
    return Page(reader.parents, reader.names, reader.labels, reader.runs)


class Model(NamedTuple):
    """Potentials between a parent and its child.

    ``leaves[feature]`` adds to the log odds that a child of main text begins another region; the feature
    ``""`` holds for every child.  ``stays[name]`` is how much likelier, as a log ratio, a name is on a child
    of another region than on one of main text.
    """

    leaves: dict[str, float]
    stays: dict[str, float]


def train(pages: Iterable[str], steps: int = 12, shrink: float = 1e-5) -> Model:
    """Fit potentials to labelled pages.

    An element's ``data-region`` is ``main`` or ``other`` and holds for what it contains until another one
    says otherwise.  Whatever lies within another region is never main text.  Of a child's evidence only its
    names speak about the parent, so that many short paragraphs can't outvote their container.
    """
    children: list[tuple[set[str], int]] = []
    inner, outer, nodes = Counter(), Counter(), 0
    for html in pages:
        page, sides = read_page(html), [1]
        nodes += len(page.parents) - 1
        for node in range(1, len(page.parents)):
            before = sides[page.parents[node]]
            sides.append(before if page.labels[node] is None else int(page.labels[node] == "main"))
            (inner if before else outer).update(x for x in page.features[node] if x.startswith("name "))
            if before:
                children.append((page.features[node] | {""}, 1 - sides[node]))
    place = {name: at for at, name in enumerate(sorted(set().union(*(names for names, _ in children))))}
    seen, left = np.zeros((len(children), len(place))), np.array([side for _, side in children])
    for row, (names, _) in enumerate(children):
        seen[row, [place[x] for x in names]] = 1
    weights = np.zeros(len(place))
    for _ in range(steps):  # Newton's method for logistic regression
        odds = 1 / (1 + np.exp(-seen @ weights))
        slope = seen.T @ (odds - left) / len(left) + shrink * weights
        bend = (seen.T * (odds * (1 - odds))) @ seen / len(left) + shrink * np.eye(len(place))
        weights -= np.linalg.solve(bend, slope)
    within, beyond = len(children), nodes - len(children)

    def ratio(name: str) -> float:
        usual = SMOOTHING * (inner[name] + outer[name]) / nodes
        return math.log((outer[name] + usual) / (beyond + SMOOTHING)) - math.log((inner[name] + usual) / (within + SMOOTHING))

    return Model(
        {name: float(weights[at]) for name, at in place.items()},
        {name: ratio(name) for name in inner | outer},
    )


def marginals(page: Page, model: Model) -> list[float]:
    """Probability of each node to be main text, by one pass of messages upward and one downward."""
    n = len(page.parents)
    weigh = lambda table, names: math.exp(max(-50.0, min(50.0, sum(table.get(x, 0.0) for x in names))))
    odds = [weigh(model.leaves, x | {""}) for x in page.features]
    leaves = [x / (1 + x) for x in odds]
    stays = [weigh(model.stays, x) for x in page.features]
    # Beliefs and messages are (other, main), scaled to add up to one.
    belief, up = [(0.5, 0.5)] * n, [(0.5, 0.5)] * n

    def scaled(other: float, main: float) -> tuple[float, float]:
        total = other + main
        return max(other / total, 1e-200), max(main / total, 1e-200)

    for node in range(n - 1, 0, -1):
        other, main = belief[node]
        up[node] = scaled(stays[node] * other, leaves[node] * other + (1 - leaves[node]) * main)
        above = belief[page.parents[node]]
        belief[page.parents[node]] = scaled(above[0] * up[node][0], above[1] * up[node][1])
    belief[0] = (0.0, 1.0)
    for node in range(1, n):
        above = belief[page.parents[node]]
        rest = scaled(above[0] / up[node][0], above[1] / up[node][1])
        other, main = belief[node]
        belief[node] = scaled(other * (rest[0] * stays[node] + rest[1] * leaves[node]), main * rest[1] * (1 - leaves[node]))
    return [main for _, main in belief]


def main_text(html: str | None, model: Model) -> str:
    """Blocks of the main text in page order, joined by an empty line; white space in a block becomes one space."""
    page = read_page(html or "")
    main = marginals(page, model)
    blocks = (" ".join("".join(texts).split()) for node, texts in page.runs if main[node] >= 0.5)
    return "\n\n".join(x for x in blocks if x)


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages(page_id, url, html)``.

    A null or empty page, and one without main text, gives an empty text.  Repeated rows each give a row;
    other columns are ignored.  Without a model, one is trained on the built-in labelled layouts.
    """
    model = model or train(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), model) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    chosen = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = chosen.mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
