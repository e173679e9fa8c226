"""Readers for fetched web payloads: HTML tables, HTML list items and ``;``-separated text.

Each response row carries a whole page, so parsing is per row: ``mapInPandas`` runs the
standard library's ``html.parser`` (or ``csv``) on each page inside the tasks that hold it.
Spark's ``xpath`` rejects ordinary HTML such as an unclosed ``<br>``, and regular
expressions cannot follow nesting, so the parser here builds a light element tree that
tolerates omitted closing tags. Work is bounded by one page; nothing passes through the
driver.
"""

from __future__ import annotations

import csv
import io
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.session import prepare, spread

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style", "template"])

# Start tags that close an open table part, and the elements those closes never cross.
_IMPLIED_CLOSE = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "thead": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "tbody": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "tfoot": {"thead", "tbody", "tfoot", "tr", "td", "th"},
    "li": {"li"},
}
_LIST_SCOPE = frozenset(["ul", "ol", "menu", "td", "th"])
_TABLE_PARTS = frozenset(["table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"])
_TABLE_SCOPE = frozenset(["table", "#document"])


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def strings(self):
        """Text pieces below this node in document order, script and style excluded."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif child.tag not in RAW_TEXT_TAGS:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def iter(self):
        """This node and every element below it, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if not isinstance(c, str))


class _TreeBuilder(HTMLParser):
    """Element tree from tolerant parsing: a closing tag pops to its most recent opening
    tag, stray closing tags are ignored, void elements never hold children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = _Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def _close_implied(self, tag):
        """Table parts close their open siblings, as browsers do; nothing crosses a table."""
        closes = _IMPLIED_CLOSE.get(tag)
        if not closes:
            return
        node, target = self.cur, None
        while node is not None and node.tag not in _TABLE_SCOPE and not (tag == "li" and node.tag in _LIST_SCOPE):
            if node.tag in closes:
                target = node
            node = node.parent
        if target is not None:
            self.cur = target.parent

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        """Closes the nearest such element; a stray end tag closes nothing outside its table or cell."""
        node = self.cur
        while node is not None and node.tag != tag:
            if node.tag == "table" or (node.tag in _TABLE_PARTS and tag not in _TABLE_PARTS):
                return
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(text: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(text or "")
    builder.close()
    return builder.root


# ---------------------------------------------------------------- list items


def list_items(html: str, container_class: str = "body-content", span_class: str = "identifier"):
    """``(span_idx, code, item)`` for each code span of a list page.

    The container is the first ``div`` whose class has the token ``container_class``, else
    the whole page. Spans are numbered in document order; a span with no ``li`` ancestor
    gives no row. ``code`` joins the span's stripped text pieces with nothing; ``item``
    joins the stripped, non-empty pieces of the nearest ``li`` with one space.
    """
    root = parse_html(html)
    container = next(
        (n for n in root.iter() if n.tag == "div" and container_class in n.classes()), root
    )
    spans = [n for n in container.iter() if n.tag == "span" and span_class in n.classes()]
    out = []
    for idx, span in enumerate(spans):
        li = span.parent
        while li is not None and li.tag != "li":
            li = li.parent
        if li is None:
            continue
        code = "".join(p.strip() for p in span.strings())
        item = " ".join(s for s in (p.strip() for p in li.strings()) if s)
        out.append((idx, code, item))
    return out


LIST_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("span_idx", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("item", T.StringType()),
    ]
)


def html_list_items(
    pages: DataFrame, container_class: str = "body-content", span_class: str = "identifier"
) -> DataFrame:
    """Code spans and their list-item text from ``pages (url, year, body)``."""

    def run(batches):
        for pdf in batches:
            rows = []
            for url, year, body in zip(pdf["url"], pdf["year"], pdf["body"]):
                for idx, code, item in list_items(body, container_class, span_class):
                    rows.append((url, year, idx, code, item))
            yield pd.DataFrame(rows, columns=LIST_ITEM_SCHEMA.fieldNames()).astype(
                {"year": "Int32", "span_idx": "Int32"}
            )

    prepare(pages.sparkSession)
    return spread(pages.select("url", F.col("year").cast("int"), "body"), "url").mapInPandas(run, LIST_ITEM_SCHEMA)


# ---------------------------------------------------------------- tables


def _cell_text(node: _Node) -> str | None:
    text = " ".join("".join(node.strings()).split())
    return text or None


def _span(cell: _Node, name: str, most: int) -> int:
    """Value of a span attribute: 1 when absent or not a number, at most what HTML allows."""
    value = (cell.attrs.get(name) or "").strip()
    return min(most, int(value)) if re.fullmatch("[0-9]{1,9}", value) else 1


def _row_cells(tr: _Node, above: dict[int, tuple[int, str | None]] | None) -> list[str | None]:
    """Cell texts of a row. With ``above`` - by column, for how many more rows a cell reaches
    down, and its text - every cell counts in each place it covers; ``above`` is brought forward."""
    out = []
    cells = [c for c in tr.children if not isinstance(c, str) and c.tag in ("td", "th")]
    if above is None:
        return [_cell_text(c) for c in cells]
    reach = {}
    for cell in cells:
        text, rows = _cell_text(cell), _span(cell, "rowspan", 65534) or 65534  # 0: to the end of the group
        for _ in range(_span(cell, "colspan", 1000) or 1):
            while len(out) in above:
                out.append(above[len(out)][1])
            if rows > 1:
                reach[len(out)] = (rows - 1, text)
            out.append(text)
    for column in range(len(out), max(above, default=-1) + 1):
        out.append(above[column][1] if column in above else None)
    left = {column: (rows - 1, text) for column, (rows, text) in above.items() if rows > 1}
    above.clear()
    above.update(left | reach)
    return out


def tables(html: str, spans: bool = False):
    """``(table_idx, header, rows)`` for every ``table`` element of a page.

    Every ``table`` element counts, in document order. The header is the ``th`` texts of
    ``thead`` (several header rows joined per column with a space), else the leading rows
    made only of ``th``; with none, ``0, 1, 2, ...``. Every other ``tr`` is a row with one
    cell per ``td`` or ``th``; rows of nested tables belong to the nested table. Short rows
    are padded with nulls to the header width. With ``spans``, a cell with ``rowspan`` or
    ``colspan`` counts in every place it covers, down to the end of its row group at most.
    """
    root = parse_html(html)
    all_tables = [n for n in root.iter() if n.tag == "table"]
    out = []
    for t_idx, table in enumerate(all_tables):
        head_rows, body_rows = [], []
        ordered = []
        _collect_rows(table, False, ordered)
        group, above = None, None
        for tr, in_head in ordered:
            if spans and tr.parent is not group:
                group, above = tr.parent, {}
            all_th = all(isinstance(cell, str) or cell.tag != "td" for cell in tr.children)
            (head_rows if in_head else body_rows).append((_row_cells(tr, above), all_th))
        if not head_rows:
            while body_rows and body_rows[0][1] and body_rows[0][0]:
                head_rows.append(body_rows.pop(0))
        head_cells = [c for c, _ in head_rows]
        width = max([len(c) for c in head_cells] + [len(c) for c, _ in body_rows] + [0])
        if head_cells:
            header = []
            for i in range(max(len(c) for c in head_cells)):
                parts = [c[i] for c in head_cells if i < len(c) and c[i]]
                header.append(" ".join(parts) if parts else str(i))
        else:
            header = [str(i) for i in range(width)]
        rows = []
        for cells, _ in body_rows:
            rows.append(cells + [None] * (len(header) - len(cells)))
        out.append((t_idx, header, rows))
    return out


def _collect_rows(node: _Node, in_head: bool, out: list) -> None:
    """Rows of ``node`` in document order, not descending into nested tables."""
    for child in node.children:
        if isinstance(child, str) or child.tag == "table":
            continue
        if child.tag == "tr":
            out.append((child, in_head))
        else:
            _collect_rows(child, in_head or child.tag == "thead", out)


TABLE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def html_tables(pages: DataFrame, first_only: bool = False) -> DataFrame:
    """Every ``table`` of ``pages (url, body)`` as ``url, table_idx, header, row_idx, cells``.

    A page without a table gives no rows. With ``first_only``, only table 0 is kept, and
    parsing stops there.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for url, body in zip(pdf["url"], pdf["body"]):
                for t_idx, header, trs in tables(body):
                    if first_only and t_idx > 0:
                        break
                    for r_idx, cells in enumerate(trs):
                        rows.append((url, t_idx, header, r_idx, cells))
            yield pd.DataFrame(rows, columns=TABLE_SCHEMA.fieldNames()).astype(
                {"table_idx": "Int32", "row_idx": "Int32"}
            )

    prepare(pages.sparkSession)
    return spread(pages.select("url", "body"), "url").mapInPandas(run, TABLE_SCHEMA)


# ---------------------------------------------------------------- delimited text


def delimited_records(text: str, sep: str = ";"):
    """``(header, rows)`` of a delimited payload with double-quote quoting.

    Quoted fields may hold separators and line breaks; records end at CRLF or LF. A leading
    byte-order mark is dropped. Empty records are skipped, empty fields are null and short
    rows are padded to the header.
    """
    text = (text or "").removeprefix("\ufeff")  # a byte-order mark is not part of the header
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    # a carriage return without a line feed belongs to its field: a character that the text lacks stands in
    stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
    lines = io.StringIO(re.sub(r"\r(?!\n)", stand_in, text), newline="")
    reader = ([v.replace(stand_in, "\r") for v in rec] for rec in csv.reader(lines, delimiter=sep, quotechar='"', doublequote=True))
    header = None
    rows = []
    for rec in reader:
        if not rec:
            continue
        if header is None:
            header = rec
            continue
        cells = [v if v != "" else None for v in rec]
        rows.append(cells + [None] * (len(header) - len(cells)))
    return header or [], rows


PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def delimited_payloads(pages: DataFrame, sep: str = ";") -> DataFrame:
    """``;``-separated bodies of ``pages (url, body)`` as ``url, header, row_idx, cells``."""

    def run(batches):
        for pdf in batches:
            rows = []
            for url, body in zip(pdf["url"], pdf["body"]):
                header, recs = delimited_records(body, sep)
                for r_idx, cells in enumerate(recs):
                    rows.append((url, header, r_idx, cells))
            yield pd.DataFrame(rows, columns=PAYLOAD_SCHEMA.fieldNames()).astype({"row_idx": "Int32"})

    prepare(pages.sparkSession)
    return spread(pages.select("url", "body"), "url").mapInPandas(run, PAYLOAD_SCHEMA)


# ---------------------------------------------------------------- register payloads


def choose_table(headers) -> int | None:
    """Index of the first table whose header has an entry containing ``nom`` and one
    containing ``dci`` (lower-cased), else 0; None for a page without tables."""
    for i, header in enumerate(headers):
        low = [h.lower() for h in header if h is not None]
        if any("nom" in h for h in low) and any("dci" in h for h in low):
            return i
    return 0 if headers else None


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)


def chosen_table_headers(pages: DataFrame) -> DataFrame:
    """Per page with at least one table, the table :func:`choose_table` picks and its header."""

    def run(batches):
        for pdf in batches:
            rows = []
            for url, body in zip(pdf["url"], pdf["body"]):
                found = tables(body)
                idx = choose_table([h for _, h, _ in found])
                if idx is not None:
                    rows.append((url, idx, found[idx][1]))
            yield pd.DataFrame(rows, columns=HEADER_SCHEMA.fieldNames()).astype({"table_idx": "Int32"})

    prepare(pages.sparkSession)
    return spread(pages.select("url", "body"), "url").mapInPandas(run, HEADER_SCHEMA)


def payload_tables(
    pages: DataFrame, choose: str = "register", sep: str = ";", spans: bool = False, headers: bool = False
) -> DataFrame:
    """Rows of one table per response of ``pages (url, route, body)``, in one pass.

    ``route`` is ``html`` or ``delimited``. HTML pages give the table picked by
    :func:`choose_table` (``choose="register"``) or their first table (``choose="first"``);
    delimited bodies give their records as table 0. Output as :func:`html_tables`. ``spans`` is
    as in :func:`tables`; with ``headers`` each table also gives a row without ``row_idx`` and
    ``cells``, so that one without rows shows its header.
    """
    if choose not in ("register", "first"):
        raise ValueError("choose must be 'register' or 'first'")

    def run(batches):
        for pdf in batches:
            rows = []
            for url, kind, body in zip(pdf["url"], pdf["route"], pdf["body"]):
                if kind == "html":
                    found = tables(body, spans)
                    idx = choose_table([h for _, h, _ in found]) if choose == "register" else (0 if found else None)
                    if idx is None:
                        continue
                    _, header, trs = found[idx]
                else:
                    idx = 0
                    header, trs = delimited_records(body, sep)
                if headers:
                    rows.append((url, idx, header, None, None))
                for r_idx, cells in enumerate(trs):
                    rows.append((url, idx, header, r_idx, cells))
            yield pd.DataFrame(rows, columns=TABLE_SCHEMA.fieldNames()).astype(
                {"table_idx": "Int32", "row_idx": "Int32"}
            )

    prepare(pages.sparkSession)
    return spread(pages.select("url", "route", "body"), "url").mapInPandas(run, TABLE_SCHEMA)
