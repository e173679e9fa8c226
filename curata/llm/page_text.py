"""Main text of web pages, from a graphical model over the element tree.

Every block element is a node that is main text or not. What it holds (tag, names in class and
id, amount of text, links, punctuation) gives its own potential, and each edge to a parent a
potential of the two labels together. Messages passed from the leaves to the root and back
(sum-product, exact on a tree) give each element's marginal probability; the text of elements
at one half or more is the page's main text. All potentials are fitted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm.common import extended
from curata.llm.page_samples import labelled_page
from curata.session import read_table

TRAINING_PAGES = 1500
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr label".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no markup; without an end tag they run to the end of the page.
RAW = "script|style|iframe|textarea|title"
#: Elements with markup but without readable text of the page.
SILENT = set("noscript template svg math object canvas select button audio video".split())
#: A tag that starts where these are open ends them first, as their end tags may be left out.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "div", "article", "section", "body"}
ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements whose own text forms blocks of its own between the elements in them.
WRAPPERS = set("html body div article section main form center".split())
#: Attributes up to the end of a tag. A quote counts only where a value starts, and one that never ends is a letter like any other.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
#: Comments, elements without markup, tags, and declarations. What has no end runs to the end of the page, so each character is read once.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({RAW})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Node:
    """A block element: where it hangs, what it is called, and what text lies right in it."""

    tag: str
    parent: int
    attributes: str
    size: int = 0
    linked: int = 0
    stops: int = 0


@dataclass(slots=True)
class Page:
    """Nodes in page order, and the text pieces with the number of their node (-1: a gap between blocks)."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, "")])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The block elements of a page and their text; broken markup closes what it leaves open.

    Text that lies right in a wrapper, beside other blocks, gets a node called ``text``, which the
    next block ends. It has the wrapper's names.
    """
    page, stack, links, last = Page(), [0], 0, 0
    nodes, pieces = page.nodes, page.pieces
    silent: dict[int, tuple[int, int]] = {}  # per open silent element the pieces and links before it
    opened = Counter()  # open elements by tag

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            if not text.isspace():
                if nodes[stack[-1]].tag in WRAPPERS:
                    start("text", nodes[stack[-1]].attributes)
                node, n = nodes[stack[-1]], len(text)
                node.size += n
                node.linked += n if links else 0
                node.stops += text.count(".") + text.count(",")
            pieces.append((stack[-1], text))

    def start(tag: str, attributes: str) -> None:
        nodes.append(Node(tag, stack[-1], attributes))
        stack.append(len(nodes) - 1)
        opened[tag] += 1

    def end(at: int) -> None:
        opened.subtract(nodes[k].tag for k in stack[at:])
        del stack[at:]

    for m in _MARKUP.finditer(source):
        add(source[last : m.start()])
        last = m.end()
        name = m[3]
        if name is None:
            continue
        tag = name.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            continue
        if tag in SILENT and not m[2]:
            if not m[4].endswith("/"):
                silent[len(nodes)] = len(pieces), links
                start(tag, m[4])
            continue
        at = m[2] and opened[tag] and next((k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag), 0)
        if at and tag in SILENT:  # a whole element leaves no trace
            first, (before, links) = stack[at], silent[stack[at]]
            end(at)
            del nodes[first:], pieces[before:]
            continue
        pieces.append((-1, " "))
        if tag in VOID and tag != "hr":
            continue
        if m[2]:
            if at:
                end(at)
                links = 0
        if nodes[stack[-1]].tag == "text":
            end(len(stack) - 1)
        if m[2] or tag in ("hr", "html", "head"):
            continue
        closes = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        if any(opened[c] for c in closes):
            for k in range(len(stack) - 1, 0, -1):
                open_tag = nodes[stack[k]].tag
                if open_tag in closes:
                    end(k)
                elif open_tag in HOLDERS or open_tag in SILENT:
                    break
        start(tag, m[4])
        if m[4].endswith("/"):
            end(len(stack) - 1)
    add(source[last:])
    if any(node.tag in SILENT for node in nodes):
        leave_out_labels(page)
    return page


def leave_out_labels(page: Page) -> None:
    """Drops the text of silent elements without an end tag, up to the first block of the page in them.

    Nothing tells where such an element should have ended, so what follows its label is page text.
    """
    nodes, ended = page.nodes, set()
    for at, (k, text) in enumerate(page.pieces):
        above, k = [], max(k, 0)
        while k and nodes[k].tag not in SILENT:
            above.append(nodes[k].tag)
            k = nodes[k].parent
        if not k or k in ended:
            continue
        if any(tag in ENDS_P or (tag in ENDS and tag != "option") for tag in above):
            while k:
                ended.add(k)
                k = nodes[k].parent
        else:
            node = nodes[page.pieces[at][0]]
            if not text.isspace():
                node.size -= len(text)
                node.linked = min(node.linked, node.size)
                node.stops -= text.count(".") + text.count(",")
            page.pieces[at] = (-1, " ")


#: Labels of a node: something else, main text, or a frame around main text.
OTHER, MAIN, FRAME = range(3)


@dataclass
class PageModel:
    """Per feature its weight for each label, the labels' shares, and how often each follows each parent's label."""

    weights: dict[str, tuple[float, float, float]]
    shares: tuple[float, float, float]
    below: tuple[tuple[float, float, float], ...]


def features(nodes: list[Node]) -> Iterator[dict[str, float]]:
    """The features of each node; text counts with what lies below it."""
    size, linked, stops = ([getattr(n, c) for n in nodes] for c in ("size", "linked", "stops"))
    for k in range(len(nodes) - 1, 0, -1):
        up = nodes[k].parent
        size[up], linked[up], stops[up] = size[up] + size[k], linked[up] + linked[k], stops[up] + stops[k]
    whole, parents = max(1, size[0]), {n.parent for n in nodes}
    for k, node in enumerate(nodes):
        found = {"any": 1.0, f"tag {node.tag}": 1.0, f"in {nodes[node.parent].tag if k else ''}": 1.0, "leaf" if k not in parents else f"holds {node.tag}": 1.0, "log size": math.log1p(size[k]) / 5, "share": size[k] / whole, "links": linked[k] / max(1, size[k]), "stops": min(1.0, 20 * stops[k] / max(20, size[k]))}
        if node.attributes:  # the marks of labelled pages stand outside class and id
            for names in _NAMES.findall(node.attributes):
                found.update((f"name {word}", 1.0) for word in _WORD.findall(names.lower()))
        yield found


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """The probability of each node to be main text, by messages up and down the tree.

    Upward, a node tells its parent how likely all that lies below is under each label of the
    parent; downward, a parent passes on what all others but this child say.
    """
    weights, shares, (b0, b1, b2), n = model.weights, model.shares, model.below, len(nodes)
    belief, up = [], [(1.0, 1.0, 1.0)] * n
    for found in features(nodes):
        x = y = z = 0.0
        for name, value in found.items():
            if name in weights:
                w = weights[name]
                x, y, z = x + value * w[0], y + value * w[1], z + value * w[2]
        top = max(x, y, z)
        belief.append([math.exp(v - top) / share for v, share in zip((x, y, z), shares, strict=True)])
    for k in range(n - 1, 0, -1):
        x, y, z = belief[k]
        m = [b[0] * x + b[1] * y + b[2] * z for b in (b0, b1, b2)]
        top = max(m)
        up[k] = m = (m[0] / top, m[1] / top, m[2] / top)
        above = belief[nodes[k].parent]
        above[0], above[1], above[2] = above[0] * m[0], above[1] * m[1], above[2] * m[2]
        top = max(above)
        if top < 1e-100:
            above[0], above[1], above[2] = above[0] / top, above[1] / top, above[2] / top
    for k in range(n):
        own = belief[k]
        if k:
            x, y, z = (a / m for a, m in zip(belief[nodes[k].parent], up[k], strict=True))
            own = [v * (x * b0[j] + y * b1[j] + z * b2[j]) for j, v in enumerate(own)]
        total = sum(own)
        belief[k] = [v / total for v in own]
    return [b[MAIN] for b in belief]


def labels(page: Page) -> list[int]:
    """Labels of a marked page: a node's own mark, else its parent's; what holds main text is its frame."""
    nodes = page.nodes
    marks = [MAIN if [n.tag for n in nodes] == ["html", "text"] else OTHER] * len(nodes)  # a page without elements is text
    for k, node in enumerate(nodes[1:], 1):
        words = node.attributes.split()
        marks[k] = MAIN if "keep" in words else OTHER if "drop" in words else marks[node.parent]
    for k in range(len(nodes) - 1, 0, -1):
        if marks[k] != OTHER and marks[nodes[k].parent] == OTHER:
            marks[nodes[k].parent] = FRAME
    return marks


def fit(pages: list[str], rounds: int = 400, ridge: float = 2e-5) -> PageModel:
    """Node potentials by logistic regression on the features, edge potentials by counting."""
    rows, columns, values, y, names = [], [], [], [], {}
    edges = np.full((3, 3), 0.5)
    for source in pages:
        page = parse(source)
        marks = labels(page)
        for k, found in enumerate(features(page.nodes)):
            for name, value in found.items():
                rows.append(len(y))
                columns.append(names.setdefault(name, len(names)))
                values.append(value)
            y.append(marks[k])
            if k:
                edges[marks[page.nodes[k].parent], marks[k]] += 1
    rows, columns, values, truth = np.array(rows), np.array(columns), np.array(values), np.eye(3)[y]
    w, speed, seen = np.zeros((3, len(names), 3)) + np.array([0, 0, 1e-8])[:, None, None]
    for step in range(1, rounds + 1):  # Adam on the ridge-penalised logistic loss
        odds = np.stack([np.bincount(rows, values * w[columns, j], len(y)) for j in range(3)], 1)
        p = np.exp(odds - odds.max(1, keepdims=True))
        error = p / p.sum(1, keepdims=True) - truth
        slope = np.stack([np.bincount(columns, values * error[rows, j], len(w)) for j in range(3)], 1) / len(y) + ridge * w
        speed, seen = 0.9 * speed + 0.1 * slope, 0.99 * seen + 0.01 * slope**2
        w = w - 0.1 * (1 - step / rounds) * speed / (1 - 0.9**step) / (np.sqrt(seen / (1 - 0.99**step)) + 1e-8)
    weights = {name: tuple(map(float, w[k])) for name, k in names.items()}
    return PageModel(weights, tuple(map(float, truth.mean(0))), tuple(tuple(map(float, e / e.sum())) for e in edges))


@lru_cache(1)
def default_model() -> PageModel:
    """The model fitted on the library's own labelled pages."""
    return fit([labelled_page(seed) for seed in range(TRAINING_PAGES)])


def main_text(source: str | None, model: PageModel) -> str:
    """The main text of one page: blocks in page order, one space between words and blocks."""
    if not source:
        return ""
    page = parse(source)
    kept = [p >= 0.5 for p in marginals(page.nodes, model)]
    return " ".join("".join(text for node, text in page.pieces if node < 0 or kept[node]).split())


def with_main_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, instead of the html, and ``n_chars``, its code points.

    The whole page is read. A null or empty page, or one without main text, has an empty text.
    Other columns are kept, but ones named like the new ones are replaced; rows are handled one by
    one, so repeated rows give repeated results and an empty table an empty one.
    """
    model = model or default_model()
    pages = pages.select(*(c for c in pages.columns if c not in ("text", "n_chars", html_col)), html_col)
    rest = pages.drop(html_col).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source, model) for source in batch.column(len(rest)).to_pylist()]
            columns = [*batch.columns[: len(rest)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*rest.names, "text", "n_chars"])

    return pages.mapInArrow(run, extended(rest, "text string, n_chars long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages``."""
    return with_main_text(read_table(spark, root, "pages").select("page_id", "url", F.col("html")))
