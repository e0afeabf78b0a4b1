"""Flatten stored HTML pages into element rows, inside Spark tasks.

Spark's XPath functions need well-formed XML, which fetched pages are not.
This module is the one place where Python touches page text: a compiled
regular-expression tokenizer walks each page once, inside ``mapInArrow``,
decoding entities as HTML does, and emits one row per structural element
(``table``, ``tr``, ``div``, ``span``, ``p``, ``article``).  Each row carries
what selectors need -- tag, id, class, attributes, decoded text (for rows,
paragraphs, spans and innermost elements), the chain of enclosing
containers, the table it sits in, and for table rows their cells, links and
icons.  Every extraction
rule (which table, which row, which cell, how to clean it) is then written
with native column expressions over these rows.

The walker is lenient: it closes unclosed rows and cells when the next one
starts, ignores stray end tags, and closes everything at the end of a
truncated page.  A page that still fails yields a single ``#error`` row.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from html import unescape
from operator import itemgetter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

EMITTED = {"table", "tr", "div", "span", "p", "article"}
CONTAINERS = {"div", "span", "table", "thead", "tbody", "tfoot", "article", "section", "header", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SECTIONS = {"thead", "tbody", "tfoot"}
KEEP_TEXT = EMITTED | {"td", "th", "a", "strong"}

ELEMENT_SCHEMA = (
    "page_id bigint, idx int, tag string, elem_id string, cls string, attrs map<string,string>, "
    "text string, ancestors array<struct<tag:string,id:string,cls:string,tab:string>>, "
    "table_ord int, section string, row_in_table int, row_in_section int, "
    "cells array<struct<tag:string,stat:string,cls:string,scope:string,text:string,href:string,link_text:string>>, "
    "links array<struct<href:string,text:string>>, strongs array<string>, inner_classes array<string>"
)

_ANCESTOR = pa.struct([("tag", pa.string()), ("id", pa.string()), ("cls", pa.string()), ("tab", pa.string())])
_CELL = pa.struct([(n, pa.string()) for n in ("tag", "stat", "cls", "scope", "text", "href", "link_text")])
_LINK = pa.struct([("href", pa.string()), ("text", pa.string())])
ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("idx", pa.int32()), ("tag", pa.string()), ("elem_id", pa.string()),
    ("cls", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
    ("ancestors", pa.list_(_ANCESTOR)), ("table_ord", pa.int32()), ("section", pa.string()),
    ("row_in_table", pa.int32()), ("row_in_section", pa.int32()), ("cells", pa.list_(_CELL)),
    ("links", pa.list_(_LINK)), ("strongs", pa.list_(pa.string())), ("inner_classes", pa.list_(pa.string())),
])


class _Frame:
    __slots__ = ("tag", "attrs", "idx", "start", "table_ord", "section", "row_in_table", "row_in_section",
                 "rows", "cells", "links", "strongs", "inner", "ancestors", "nested", "containers", "chosen", "apart")

    def __init__(self, tag, attrs, idx, start, ancestors):
        self.tag, self.attrs, self.idx, self.start, self.ancestors = tag, attrs, idx, start, ancestors
        self.table_ord = self.section = self.row_in_table = self.row_in_section = None
        self.rows = 0
        self.nested = self.apart = False
        self.chosen = True
        self.containers = None
        self.cells, self.links, self.strongs, self.inner = [], [], [], []


# One token per match: comment, declaration or processing instruction, end tag,
# start tag (name, attribute text, self-closing slash), text, or a stray "<".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<![^>]*>?|<\?[^>]*>?"
    r"|</\s*([A-Za-z][^\s/>]*)[^>]*>?"
    r"|<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*?)(/?)>"
    r"|([^<]+)|<",
    re.S,
)
_ATTR = re.compile(r"""([^\s/>"'=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_TEXT = {"script", "style"}

# Most of a page is table rows whose cells hold text and at most one link.  The
# content of such a row is matched at once; any other row is read tag by tag.
_PLAIN_ATTRS = r"""(?:\s+[A-Za-z][\w-]*="[^"]*")"""
_PLAIN_CONTENT = rf"{_PLAIN_ATTRS}*+>[^<]*+(?:<a{_PLAIN_ATTRS}++>[^<]*+</a>[^<]*+)?+"
_PLAIN_ROW = re.compile(rf"(?:[^<]*+<t(?:d{_PLAIN_CONTENT}</td>|h{_PLAIN_CONTENT}</th>))*+([^<]*+)</tr>")
_PLAIN_CELL = re.compile(
    rf"([^<]*+)<(t[dh])({_PLAIN_ATTRS}*+)>([^<]*+)(?:<a({_PLAIN_ATTRS}++)>([^<]*+)</a>([^<]*+))?+</t[dh]>")

# The rest of such a row and all such rows after it, for rows that nobody asked for.
_OTHER_ATTRS = r"""(?:\s+[A-Za-z][\w-]*="[^"<]*")"""
_OTHER_CONTENT = rf"{_OTHER_ATTRS}*+>[^<]*+(?:<a{_OTHER_ATTRS}++>[^<]*+</a>[^<]*+)?+"
_OTHER_ROW = rf"(?:[^<]*+<t(?:d{_OTHER_CONTENT}</td>|h{_OTHER_CONTENT}</th>))*+[^<]*+</tr>"
_ONE_OTHER_ROW = re.compile(_OTHER_ROW)
_OTHER_ROWS = re.compile(rf"{_OTHER_ROW}(?:\s*+<tr{_OTHER_ATTRS}*+>{_OTHER_ROW})*+")


def _attributes(text: str) -> dict[str, str]:
    if not text:
        return {}
    return {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTR.findall(text)}


@lru_cache(maxsize=4096)  # the cells of one statistic carry the same attributes on every row
def _cell_attributes(text: str) -> tuple[str | None, str | None, str | None]:
    found = _attributes(text)
    return found.get("data-stat"), found.get("class"), found.get("scope")


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


class _Flattener:
    def __init__(self, page_id: int, rows_in: frozenset[str] | None = None, heads: bool = False):
        self.page_id = page_id
        self.rows_in = rows_in
        self.heads = heads
        self.stack: list[_Frame] = []
        self.texts: list[str] = []
        self.out: list[dict] = []
        self.count = 0
        self.tables = 0

    # -- helpers -------------------------------------------------------------
    def _nearest(self, tags, stop=None):
        for f in reversed(self.stack):
            if f.tag in tags:
                return f
            if stop and f.tag in stop:
                return None
        return None

    def _close_until(self, frame: _Frame):
        while self.stack:
            top = self.stack.pop()
            self._finish(top)
            if top is frame:
                return

    def _finish(self, f: _Frame):
        text = "".join(self.texts[f.start:])
        if f.tag == "a":
            link = {"href": f.attrs.get("href"), "text": text}
            for target in (self._nearest({"td", "th"}, stop={"tr", "table"}), self._nearest({"tr"}, stop={"table"})):
                if target is not None:
                    target.links.append(link)
            return
        if f.tag == "strong":
            for target in (self._nearest({"tr"}, stop={"table"}), self._nearest({"p"})):
                if target is not None:
                    target.strongs.append(text)
            return
        if f.tag in ("td", "th"):
            row = self._nearest({"tr"}, stop={"table"})
            if row is not None:
                first = f.links[0] if f.links else {"href": None, "text": None}
                row.cells.append({
                    "tag": f.tag, "stat": f.attrs.get("data-stat"), "cls": f.attrs.get("class"),
                    "scope": f.attrs.get("scope"), "text": text, "href": first["href"], "link_text": first["text"],
                })
            return
        if f.tag in EMITTED:
            # Containers of tables, rows and paragraphs leave their text to
            # them, which keeps a page's text from being repeated at every level.
            if self.stack and (f.nested or f.tag in ("table", "tr", "p", "article")):
                self.stack[-1].nested = True
            if f.tag == "tr" and not f.chosen:
                if not self.heads:
                    return
                text, f.cells = None, [c for c in f.cells if c["tag"] == "th"][:1]
                f.links, f.strongs, f.inner = [], [], []
            keep_text = f.tag in ("tr", "p", "span") or not (f.nested or f.tag == "table" and self.rows_in is not None)
            self.out.append({
                "page_id": self.page_id, "idx": f.idx, "tag": f.tag, "elem_id": f.attrs.get("id"),
                "cls": f.attrs.get("class"), "attrs": list(f.attrs.items()), "text": text if keep_text else None,
                "ancestors": f.ancestors, "table_ord": f.table_ord, "section": f.section,
                "row_in_table": f.row_in_table, "row_in_section": f.row_in_section,
                "cells": f.cells if f.tag == "tr" else None,
                "links": f.links if f.tag == "tr" else None,
                "strongs": f.strongs if f.tag in ("tr", "p") else None,
                "inner_classes": f.inner if f.tag == "tr" else None,
            })

    # -- parser callbacks ----------------------------------------------------
    def feed(self, html: str):
        pos, n = 0, len(html)
        match, texts = _TOKEN.match, self.texts
        while pos < n:
            m = match(html, pos)
            pos = m.end()
            kind = m.lastindex
            if kind == 5:
                texts.append(_decoded(m.group(5)))
            elif kind == 4:
                tag, attrs, slash = m.group(2, 3, 4)
                tag = tag.lower()
                self.handle_starttag(tag, _attributes(attrs))
                if slash and tag not in VOID and self.stack and self.stack[-1].tag == tag:
                    self._close_until(self.stack[-1])
                if tag == "tr" and not slash:
                    if not self.stack[-1].chosen and self._apart():
                        other = _ONE_OTHER_ROW.match(html, pos) if self.heads else None
                        if other:
                            head = html.find("<th", pos, other.end())
                            self.plain_row([_PLAIN_CELL.match(html, head).groups("")] if head >= 0 else [], "")
                            pos = other.end()
                            continue
                        others = None if self.heads else _OTHER_ROWS.match(html, pos)
                        if others:
                            self.pass_rows(html.count("<tr", pos, others.end()))
                            pos = others.end()
                            continue
                    plain = _PLAIN_ROW.match(html, pos)
                    if plain:
                        self.plain_row(_PLAIN_CELL.findall(html, pos, plain.end()), plain.group(1))
                        pos = plain.end()
                elif tag in _RAW_TEXT:
                    end = html.lower().find(f"</{tag}", pos)
                    end = n if end < 0 else end
                    self.handle_data(html[pos:end])
                    pos = end
            elif kind == 1:
                self.handle_endtag(m.group(1).lower())
            elif m.group(0) == "<":
                texts.append("<")

    def _is_chosen(self, attrs: dict[str, str]) -> bool:
        return f"#{attrs.get('id')}" in self.rows_in or any(f".{c}" in self.rows_in for c in (attrs.get("class") or "").split())

    def _apart(self) -> bool:
        """Whether the row just opened lies in a table whose text no other element keeps."""
        table = self.stack[-2] if len(self.stack) > 1 else None
        if table is not None and table.tag in SECTIONS and len(self.stack) > 2:
            table = self.stack[-3]
        return table is not None and table.tag == "table" and table.apart

    def pass_rows(self, more: int):
        """Close the row just opened and count it and ``more`` rows after it."""
        self._close_until(self.stack[-1])
        for f in self.stack[-2:]:
            if f.tag in SECTIONS or f.tag == "table":
                f.rows += more

    def plain_row(self, cells: list[tuple], rest: str):
        """Fill and close the row just opened: its cells as ``_PLAIN_CELL`` finds them, and the text after them."""
        row, texts = self.stack[-1], self.texts
        self.count += len(cells)
        for before, tag, attrs, text, link_attrs, link_text, after in cells:
            stat, cls, scope = _cell_attributes(attrs)
            if before:
                texts.append(_decoded(before))
            if "&" in text:
                text = unescape(text)
            if cls:
                row.inner.extend(cls.split())
            if link_attrs:
                self.count += 1
                link = _attributes(link_attrs)
                if "class" in link:
                    row.inner.extend(link["class"].split())
                href, link_text = link.get("href"), _decoded(link_text)
                row.links.append({"href": href, "text": link_text})
                text = f"{text}{link_text}{_decoded(after)}"
            else:
                href = link_text = None
            texts.append(text)
            row.cells.append({"tag": tag, "stat": stat, "cls": cls, "scope": scope, "text": text, "href": href, "link_text": link_text})
        texts.append(_decoded(rest))
        self._close_until(row)

    def _containers(self) -> list[dict]:
        """The open containers, listed once for all elements with the same parent."""
        if not self.stack:
            return []
        parent = self.stack[-1]
        if parent.containers is None:
            parent.containers = [
                {"tag": f.tag, "id": f.attrs.get("id"), "cls": f.attrs.get("class"), "tab": f.attrs.get("data-ui-tab")}
                for f in self.stack if f.tag in CONTAINERS
            ]
        return parent.containers

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            return
        if tag == "tr":
            open_row = self._nearest({"tr"}, stop={"table"})
            if open_row is not None:
                self._close_until(open_row)
        elif tag in ("td", "th"):
            open_cell = self._nearest({"td", "th"}, stop={"tr", "table"})
            if open_cell is not None:
                self._close_until(open_cell)
        elif tag in SECTIONS:
            open_section = self._nearest(SECTIONS, stop={"table"})
            if open_section is not None:
                self._close_until(open_section)
        elif tag == "p":
            open_p = self._nearest({"p"}, stop={"div", "article", "table", "td", "th"})
            if open_p is not None:
                self._close_until(open_p)
        if "class" in attrs:
            row = self._nearest({"tr"}, stop={"table"})
            if row is not None:
                row.inner.extend(attrs["class"].split())
        ancestors = self._containers() if tag in EMITTED else None
        frame = _Frame(tag, attrs, self.count, len(self.texts), ancestors)
        self.count += 1
        if self.rows_in is not None:
            frame.chosen = bool(self.stack) and self.stack[-1].chosen or tag in CONTAINERS and self._is_chosen(attrs)
            if tag == "table":
                around = [f.tag for f in self.stack]
                while around and around[-1] == "div":  # these leave their text to the table
                    around.pop()
                frame.apart = KEEP_TEXT.isdisjoint(around)
        table = self._nearest({"table"})
        if tag == "table":
            frame.table_ord = self.tables
            self.tables += 1
        elif table is not None:
            frame.table_ord = table.table_ord
        if tag == "tr" and table is not None:
            frame.row_in_table = table.rows
            table.rows += 1
            section = self._nearest(SECTIONS, stop={"table"})
            if section is not None:
                frame.section = section.tag
                frame.row_in_section = section.rows
                section.rows += 1
        self.stack.append(frame)

    def handle_endtag(self, tag):
        for f in reversed(self.stack):
            if f.tag == tag:
                self._close_until(f)
                return

    def handle_data(self, data):
        self.texts.append(data)

    def finish(self) -> list[dict]:
        while self.stack:
            self._close_until(self.stack[-1])
        return self.out


def flatten_page(page_id: int, html: str | None, rows_in: frozenset[str] | None = None, heads: bool = False) -> list[dict]:
    """Element rows of one page (see :data:`ELEMENT_SCHEMA` and, for ``rows_in`` and ``heads``, :func:`page_elements`)."""
    try:
        parser = _Flattener(page_id, rows_in, heads)
        parser.feed(html or "")
        return parser.finish()
    except Exception as exc:  # a page must never fail the job
        return [dict.fromkeys(ARROW_SCHEMA.names) | {"page_id": page_id, "idx": -1, "tag": "#error", "text": f"{type(exc).__name__}: {exc}"}]


def _struct_lists(lists: tuple[list[dict] | None], struct: pa.StructType) -> pa.Array:
    """A column of lists of structs, built field by field; a list that several rows share is converted once."""
    places: dict[int, int] = {}
    rows = [places.setdefault(id(one), len(places)) for one in lists]
    known = {id(one): one for one in lists}
    distinct = [known[key] for key in places]
    items = [item for one in distinct if one for item in one]
    values = zip(*map(itemgetter(*(f.name for f in struct)), items)) if items else [[]] * len(struct)
    fields = [pa.array(column, f.type) for column, f in zip(values, struct)]
    ends = np.cumsum([0, *(len(one) if one else 0 for one in distinct)], dtype=np.int32)
    found = pa.ListArray.from_arrays(
        pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(struct)), mask=pa.array([one is None for one in distinct]))
    return found if len(distinct) == len(rows) else found.take(pa.array(rows))


def _record_batch(rows: list[dict]) -> pa.RecordBatch:
    columns = []
    for field, values in zip(ARROW_SCHEMA, zip(*map(itemgetter(*ARROW_SCHEMA.names), rows))):
        structs = pa.types.is_list(field.type) and pa.types.is_struct(field.type.value_type)
        columns.append(_struct_lists(values, field.type.value_type) if structs else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)


ROWS_PER_BATCH = 4_000


def _flatten_batches(batches: Iterator[pa.RecordBatch], rows_in: frozenset[str] | None = None, heads: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[dict] = []
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            rows.extend(flatten_page(page_id.as_py(), html.as_py(), rows_in, heads))
            if len(rows) >= ROWS_PER_BATCH:
                yield _record_batch(rows)
                rows = []
        if rows:
            yield _record_batch(rows)


PAGES_PER_TASK = 500


def page_elements(pages: DataFrame, n_pages: int | None = None, rows_in: frozenset[str] | None = None, heads: bool = False) -> DataFrame:
    """One row per structural element of every page in ``pages(page_id, html)``.

    Table rows are most of a page.  ``rows_in`` names the containers whose table
    rows are wanted, as ``#id`` or ``.class``: other table rows are left out, which
    saves most of the work, and tables then come without text.  With ``heads`` the
    other rows come too, but with nothing inside except their first header cell.

    Parsing dominates the cost of every page job, so pages are hashed by
    ``page_id`` over an explicit number of tasks: at least twice the
    cluster's cores (or the shuffle partition count if larger), and enough
    that no task holds more than :data:`PAGES_PER_TASK` pages when
    ``n_pages`` is known -- which also bounds the HTML in one Arrow batch.
    Left to itself, adaptive execution would merge the page shuffle into a
    few large partitions, since it sizes them by bytes, not by parsing work.
    """
    spark = pages.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if n_pages:
        tasks = max(tasks, -(-n_pages // PAGES_PER_TASK))
    pages = pages.select("page_id", "html").repartition(tasks, "page_id")
    return pages.mapInArrow(partial(_flatten_batches, rows_in=rows_in, heads=heads), ELEMENT_SCHEMA)
