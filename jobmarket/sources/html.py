"""One lenient tokenising pass over crawled pages, run with ``mapInArrow``.

Spark has no HTML reader that tolerates unclosed tags, so each page is read
once by the standard-library tokenizer inside the executors, in Arrow batches.
The pass only locates elements and returns raw strings and arrays: the body's
classes, the first match of each requested selector, linked-data script bodies,
meta tags, icon-labelled fact blocks and salary items. Every rule applied to
those values afterwards is a Spark Column expression.

Selectors are tag names, ``.class`` and ``#id`` parts, and descendant steps
separated by spaces, e.g. ``.offer-details__where .company``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# This module is the only Python that runs on executors; ship it with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Markup read at once. What is found in it takes many times the memory.
SLICE_BYTES = 1 << 20

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen command basefont frame".split()
)
# Elements whose text is not part of the page text.
NON_TEXT_TAGS = frozenset(("script", "style", "template"))
# Start tags that implicitly close an open paragraph.
CLOSES_P = frozenset(
    "p div ul ol dl table h1 h2 h3 h4 h5 h6 pre form blockquote section article header footer nav main aside hr".split()
)
# An open list item, option, row or cell closes when one of these starts at its level.
SIBLING_CLOSE = {
    "li": frozenset(("li",)),
    "option": frozenset(("option",)),
    "tr": frozenset(("tr",)),
    "td": frozenset(("td", "th", "tr")),
    "th": frozenset(("td", "th", "tr")),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
}

FACT_BLOCK_CLASS = "offer-datas"
ICON_CLASS = "uimm-icon"
SALARY_ITEM_CLASS = "offer-card__datas-item"
SALARY_ICON_CLASSES = frozenset(("uimm-icon", "salaire"))
LD_JSON_TYPE = "application/ld+json"


class _Element:
    __slots__ = ("tag", "attrs", "classes", "parent", "start", "end", "last")

    def __init__(self, tag, attrs, parent, start):
        self.tag = tag
        self.attrs = attrs
        self.classes = attrs.get("class", "").split()
        self.parent = parent
        self.start = start  # first text chunk inside
        self.end = None  # one past the last text chunk inside
        self.last = None  # index of the last descendant element


class _Tree(HTMLParser):
    """Flat element list in document order, with text chunks and parent links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.chunks: list[str] = []
        self.scripts: list[tuple[int, str]] = []
        self.open: list[int] = []

    def _close_top(self):
        idx = self.open.pop()
        el = self.elements[idx]
        el.end = len(self.chunks)
        el.last = len(self.elements) - 1

    def handle_starttag(self, tag, attrs):
        if self.open:
            top = self.elements[self.open[-1]].tag
            if top == "p" and tag in CLOSES_P:
                self._close_top()
            elif tag in SIBLING_CLOSE.get(top, ()):
                self._close_top()
        first = {}
        for name, value in attrs:
            if name not in first:
                first[name] = value if value is not None else ""
        parent = self.open[-1] if self.open else -1
        self.elements.append(_Element(tag, first, parent, len(self.chunks)))
        idx = len(self.elements) - 1
        if tag in VOID_TAGS:
            el = self.elements[idx]
            el.end = el.start
            el.last = idx
        else:
            self.open.append(idx)

    def parse_marked_section(self, i, report=1):
        """Skip sections such as ``<![x[ ... ]]>``, known or not, as browsers do."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.open and self.open[-1] == len(self.elements) - 1:
            self._close_top()

    def handle_endtag(self, tag):
        for pos in range(len(self.open) - 1, -1, -1):
            if self.elements[self.open[pos]].tag == tag:
                while len(self.open) > pos:
                    self._close_top()
                return

    def handle_data(self, data):
        if self.open and self.elements[self.open[-1]].tag in NON_TEXT_TAGS:
            top = self.elements[self.open[-1]]
            if top.tag == "script":
                self.scripts.append((self.open[-1], data))
            return
        self.chunks.append(data)

    def finish(self):
        self.close()
        while self.open:
            self._close_top()
        return self

    def text(self, idx: int) -> str:
        el = self.elements[idx]
        return "".join(self.chunks[el.start:el.end])


def _parse_compound(part: str):
    tag, classes, ident = None, [], None
    token, kind = "", "tag"
    for ch in part + "\0":
        if ch in ".#\0":
            if token:
                if kind == "tag":
                    tag = token.lower()
                elif kind == "class":
                    classes.append(token)
                else:
                    ident = token
            token = ""
            kind = "class" if ch == "." else "id"
        else:
            token += ch
    return tag, frozenset(classes), ident


def compile_selector(selector: str):
    steps = [_parse_compound(p) for p in selector.split()]
    if not steps:
        raise ValueError("empty selector")
    return steps


def _matches(el: _Element, step) -> bool:
    tag, classes, ident = step
    if tag is not None and el.tag != tag:
        return False
    if classes and not classes.issubset(el.classes):
        return False
    if ident is not None and el.attrs.get("id") != ident:
        return False
    return True


def _select_first(tree: _Tree, steps):
    *ancestors, last = steps
    for idx, el in enumerate(tree.elements):
        if not _matches(el, last):
            continue
        need = len(ancestors) - 1
        parent = el.parent
        while need >= 0 and parent >= 0:
            if _matches(tree.elements[parent], ancestors[need]):
                need -= 1
            parent = tree.elements[parent].parent
        if need < 0:
            return idx
    return None


def _first_descendant(tree: _Tree, idx: int, test):
    el = tree.elements[idx]
    for j in range(idx + 1, (el.last or idx) + 1):
        if test(tree.elements[j]):
            return j
    return None


def read_page(html: str, selectors: dict):
    """Everything the page rules need from one page, as plain Python values."""
    tree = _Tree()
    tree.feed(html)
    tree.finish()
    els = tree.elements
    body = next((e for e in els if e.tag == "body"), None)
    selected = {}
    for name, (steps, attr) in selectors.items():
        idx = _select_first(tree, steps)
        if idx is None:
            selected[name] = None
        elif attr:
            selected[name] = els[idx].attrs.get(attr)
        else:
            selected[name] = tree.text(idx)
    scripts = [
        text for owner, text in _script_texts(tree)
        if els[owner].attrs.get("type") == LD_JSON_TYPE
    ]
    metas = [
        {"name": e.attrs.get("name"), "property": e.attrs.get("property"), "content": e.attrs.get("content")}
        for e in els if e.tag == "meta"
    ]
    facts = []
    salary = []
    for idx, el in enumerate(els):
        if FACT_BLOCK_CLASS in el.classes:
            icon = _first_descendant(tree, idx, lambda e: ICON_CLASS in e.classes)
            div = _first_descendant(tree, idx, lambda e: e.tag == "div")
            if icon is not None and div is not None:
                facts.append({"icon_classes": els[icon].classes, "value": tree.text(div)})
        if SALARY_ITEM_CLASS in el.classes:
            if _first_descendant(tree, idx, lambda e: SALARY_ICON_CLASSES.issubset(e.classes)) is not None:
                salary.append(tree.text(idx))
    return {
        "markup_ok": True,
        "body_classes": body.classes if body is not None else None,
        "selected": list(selected.items()),
        "ld_scripts": scripts,
        "metas": metas,
        "facts": facts,
        "salary_items": salary,
    }


def _script_texts(tree: _Tree):
    merged: dict[int, list[str]] = {}
    for owner, text in tree.scripts:
        merged.setdefault(owner, []).append(text)
    return [(owner, "".join(parts)) for owner, parts in merged.items()]


PAGE_PARTS = pa.struct([
    ("markup_ok", pa.bool_()),
    ("body_classes", pa.list_(pa.string())),
    ("selected", pa.map_(pa.string(), pa.string())),
    ("ld_scripts", pa.list_(pa.string())),
    ("metas", pa.list_(pa.struct([("name", pa.string()), ("property", pa.string()), ("content", pa.string())]))),
    ("facts", pa.list_(pa.struct([("icon_classes", pa.list_(pa.string())), ("value", pa.string())]))),
    ("salary_items", pa.list_(pa.string())),
])

PAGE_PARTS_DDL = (
    "struct<markup_ok: boolean, body_classes: array<string>, selected: map<string,string>, "
    "ld_scripts: array<string>, metas: array<struct<name: string, property: string, content: string>>, "
    "facts: array<struct<icon_classes: array<string>, value: string>>, salary_items: array<string>>"
)

_FAILED = {
    "markup_ok": False, "body_classes": None, "selected": None, "ld_scripts": None,
    "metas": None, "facts": None, "salary_items": None,
}


def slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds at most ``limit`` bytes of column ``name``, or one row more."""
    start = held = 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_pylist()):
        held += size
        if held > limit:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def page_parts(
    pages: DataFrame,
    selectors: dict[str, tuple[str, str | None]],
    html_col: str = "html",
) -> DataFrame:
    """Add a ``parts`` struct column read from each page's markup.

    ``html`` is dropped.
    ``selectors`` maps an output name to (selector, attribute or None). Rows with
    NULL markup get a NULL ``parts``. Input with fewer partitions than the
    cluster has cores is spread first; larger inputs keep their partitioning.
    """
    compiled = {name: (compile_selector(sel), attr) for name, (sel, attr) in selectors.items()}
    keep = [c for c in pages.columns if c != html_col]
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores)
    source_cols = keep + [html_col]
    in_schema = pages.select(*source_cols).schema
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields if f.name in keep]
        + [f"parts {PAGE_PARTS_DDL}"]
    )

    def run(batches):
        for batch in (piece for whole in batches for piece in slices(whole, html_col)):
            htmls = batch.column(html_col).to_pylist()
            parts = []
            for html in htmls:
                if html is None:
                    parts.append(None)
                    continue
                try:
                    parts.append(read_page(html, compiled))
                except Exception:
                    parts.append(_FAILED)
            arrays = [batch.column(c) for c in keep] + [pa.array(parts, type=PAGE_PARTS)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["parts"])

    return pages.select(*source_cols).mapInArrow(run, out_schema)
