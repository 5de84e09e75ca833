"""Pages to element rows: the one Python stage of extraction.

Each page is tokenised with the standard library's ``html.parser`` and a stack
of open tags, inside ``mapInArrow`` so that whole Arrow batches cross the JVM
boundary at once. The output keeps one array of elements per page, numbered in
pre-order (start-tag order). Because of that numbering every element's
descendants are the contiguous run ``pos+1 .. end_pos`` of the array, so later
stages find "rows inside a table" or "cells inside a row" with ``slice`` and
never join elements to elements: extraction needs no shuffle at all. Each
element also knows the next table and the next ``b`` that start after it, so
"the table after this title" is a look-up and not a search through the page.

Parsing is lenient and follows the usual forgiving tree building: null HTML
reads as empty, entities are decoded, tag and attribute names are lower-case,
void tags contain nothing, an end tag closes the nearest open element of its
name and everything opened after it (and is ignored when none is open),
nothing closes implicitly, and elements still open at the end close there.
Text comes from descendant text nodes outside comments, script and style,
each stripped, empty ones dropped, joined by '' (tight) or ' ' (spaced).
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TAGS = ("a", "b", "h1", "h2", "img", "table", "tr", "td", "th")

VOID_TAGS = frozenset((
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame", "hr", "image",
    "img", "input", "isindex", "keygen", "link", "menuitem", "meta", "nextid", "param", "source",
    "spacer", "track", "wbr",
))
TEXTLESS_TAGS = frozenset(("script", "style"))

#: Bounds of a worker's memory: HTML characters after which parsed pages are handed on, and elements held as Python values.
BATCH_CHARS = 1 << 19
PACKED_ELEMENTS = 4096

ELEMENT = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text_tight", T.StringType()),
    T.StructField("text_spaced", T.StringType()),
    T.StructField("next_table", T.IntegerType()),
    T.StructField("next_b", T.IntegerType()),
])

_ARROW_ELEMENT = pa.struct([
    pa.field("pos", pa.int32()),
    pa.field("end_pos", pa.int32()),
    pa.field("tag", pa.string()),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("text_tight", pa.string()),
    pa.field("text_spaced", pa.string()),
    pa.field("next_table", pa.int32()),
    pa.field("next_b", pa.int32()),
])


class _TreeBuilder(HTMLParser):
    """Collects elements of a tag set with their pre-order extent and text, in compact columns.

    Attributes go to ``add_attrs``, element by element in pre-order.
    """

    def __init__(self, tags: frozenset[str], add_attrs: Callable[[dict[str, str]], None]):
        super().__init__(convert_charrefs=True)
        self.tags = tags
        self.add_attrs = add_attrs
        self.stack: list[tuple[str, int]] = []
        self.element_tags: list[str] = []
        self.first_text, self.last_text, self.end_pos = array("i"), array("i"), array("i")
        self.texts: list[str] = []
        self.textless = 0
        self.pieces: list[str] = []  # of the text node being read
        self.names: dict[str, str] = {}  # of tags and attributes, each kept once

    def _end_text(self) -> None:
        text = "".join(self.pieces).strip()
        self.pieces.clear()
        if text:
            self.texts.append(text)

    def _open(self, tag: str, attrs, void: bool) -> None:
        idx = -1
        if tag in self.tags:
            idx = len(self.element_tags)
            amap: dict[str, str] = {}
            for k, v in attrs:
                amap[self.names.setdefault(k, k)] = "" if v is None else v
            self.add_attrs(amap)
            self.element_tags.append(self.names.setdefault(tag, tag))
            self.first_text.append(len(self.texts))
            self.last_text.append(len(self.texts))
            self.end_pos.append(idx)
        if void:
            if idx >= 0:
                self._close(idx)
            return
        if tag in TEXTLESS_TAGS:
            self.textless += 1
        self.stack.append((tag, idx))

    def _close(self, idx: int) -> None:
        self.last_text[idx] = len(self.texts)
        self.end_pos[idx] = len(self.element_tags) - 1

    def _pop(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, idx = self.stack.pop()
            if tag in TEXTLESS_TAGS:
                self.textless -= 1
            if idx >= 0:
                self._close(idx)

    def handle_starttag(self, tag, attrs):
        self._end_text()
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        self._end_text()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self._pop(depth)
                return

    def handle_data(self, data):
        if self.textless == 0:
            self.pieces.append(data)

    def handle_comment(self, data):
        self._end_text()

    def handle_decl(self, decl):
        self._end_text()

    def unknown_decl(self, data):
        self._end_text()

    def handle_pi(self, data):
        self._end_text()

    def parse_html_declaration(self, i):
        """A declaration that cannot be read is text, and reading goes on behind its first two characters."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            self.handle_data(self.rawdata[i:i + 2])
            return i + 2

    def finish(self) -> None:
        self.close()
        self._end_text()
        self._pop(0)


def _read_page(html: str | None, tags: frozenset[str], add_attrs: Callable[[dict[str, str]], None]) -> _TreeBuilder:
    page = _TreeBuilder(tags, add_attrs)
    if html:
        page.feed(html)
    page.finish()
    return page


def parse_html(html: str | None, tags: frozenset[str] = frozenset(DEFAULT_TAGS)) -> tuple[list, list[str]]:
    """Parse one page; returns (elements, texts), an element being [tag, attrs, first_text, last_text, end_pos]."""
    attrs: list[dict[str, str]] = []
    page = _read_page(html, tags, attrs.append)
    elements = zip(page.element_tags, attrs, page.first_text, page.last_text, page.end_pos)
    return [list(e) for e in elements], page.texts


def next_of(tag: str, tags: list[str]) -> list[int | None]:
    """For each element, given the tags of all, the position of the next one called ``tag`` that starts after it."""
    found, following = None, []
    for i in range(len(tags) - 1, -1, -1):
        following.append(found)
        if tags[i] == tag:
            found = i
    following.reverse()
    return following


class _Elements:
    """Elements of consecutive pages as Arrow columns, of which only the last few values are held as Python values."""

    def __init__(self):
        self.packed: dict[str, list[pa.Array]] = {f.name: [] for f in _ARROW_ELEMENT}
        self.plain: dict[str, list] = {f.name: [] for f in _ARROW_ELEMENT if f.name != "attrs"}
        self.map_offsets, self.keys, self.values = [0], [], []
        self.offsets = [0]  # where each page ends

    def _pack(self, *names: str) -> None:
        for name in names:
            self.packed[name].append(pa.array(self.plain[name], _ARROW_ELEMENT.field(name).type))
            self.plain[name].clear()

    def _pack_attrs(self) -> None:
        self.packed["attrs"].append(pa.MapArray.from_arrays(
            pa.array(self.map_offsets, pa.int32()), pa.array(self.keys, pa.string()), pa.array(self.values, pa.string())
        ))
        self.map_offsets, self.keys, self.values = [0], [], []

    def _add_attrs(self, attrs: dict[str, str]) -> None:
        self.keys.extend(attrs.keys())
        self.values.extend(attrs.values())
        self.map_offsets.append(len(self.keys))
        if len(self.map_offsets) > PACKED_ELEMENTS:
            self._pack_attrs()

    def add_page(self, html: str | None, tags: frozenset[str]) -> None:
        page = _read_page(html, tags, self._add_attrs)
        n = len(page.element_tags)
        columns = {
            "pos": range(n), "end_pos": page.end_pos, "tag": page.element_tags,
            "next_table": next_of("table", page.element_tags), "next_b": next_of("b", page.element_tags),
        }
        for name, values in columns.items():
            for start in range(0, n, PACKED_ELEMENTS):
                self.plain[name] += values[start:start + PACKED_ELEMENTS]
                if len(self.plain[name]) >= PACKED_ELEMENTS:
                    self._pack(name)
        tight, spaced, chars = self.plain["text_tight"], self.plain["text_spaced"], 0
        for a, b in zip(page.first_text, page.last_text):
            chunk = page.texts[a:b]
            tight.append("".join(chunk))
            spaced.append(" ".join(chunk))
            chars += len(spaced[-1])
            if len(spaced) >= PACKED_ELEMENTS or chars >= BATCH_CHARS:  # nested tables repeat the text of a long page
                self._pack("text_tight", "text_spaced")
                chars = 0
        self.offsets.append(self.offsets[-1] + n)

    def per_page(self) -> pa.ListArray:
        """One list of elements per page; the pieces of a column are let go as soon as they are joined."""
        self._pack(*self.plain)
        self._pack_attrs()
        columns = [pa.concat_arrays(self.packed.pop(f.name)) for f in _ARROW_ELEMENT]
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_ARROW_ELEMENT)))


def _parse_batches(batches, tags: frozenset[str], id_col: str, keep: tuple[str, ...]):
    """Parsed rows in batches of about ``BATCH_CHARS`` of HTML, however large the batches that come in."""
    for batch in batches:
        htmls = batch.column("html")
        start, chars, elements = 0, 0, _Elements()
        for stop in range(1, batch.num_rows + 1):
            html = htmls[stop - 1].as_py()
            elements.add_page(html, tags)
            chars += len(html or "")
            if chars >= BATCH_CHARS or stop == batch.num_rows:
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(id_col)] + [rows.column(c) for c in keep] + [elements.per_page()],
                    names=[id_col, *keep, "elements"],
                )
                start, chars, elements = stop, 0, _Elements()


def _ship_by_value() -> None:
    """Executors need not have this package installed: send this module's code with the task."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_pages(pages: DataFrame, tags=DEFAULT_TAGS, id_col: str = "fetch_id", keep=("url",)) -> DataFrame:
    """One row per input page: ``(id_col, *keep, elements array<struct>)``, elements in pre-order.

    Map-only: no shuffle, one pass of the Python tokenizer per page. ``keep``
    columns pass through unchanged so later stages need no join back.
    """
    _ship_by_value()
    tagset = frozenset(t.lower() for t in tags)
    keep = tuple(c for c in keep if c in pages.columns and c not in (id_col, "html"))
    src = pages.select(F.col(id_col).cast("long").alias(id_col), *keep, F.col("html"))
    schema = T.StructType(
        [T.StructField(id_col, T.LongType())]
        + [src.schema[c] for c in keep]
        + [T.StructField("elements", T.ArrayType(ELEMENT))]
    )

    def run(batches):
        return _parse_batches(batches, tagset, id_col, keep)

    return src.mapInArrow(run, schema)


def html_elements(pages: DataFrame, tags=DEFAULT_TAGS) -> DataFrame:
    """Flat element rows ``(fetch_id, pos, end_pos, tag, attrs, text_tight, text_spaced)``.

    Copies of one fetch are dropped before parsing (they are exact repeats).
    """
    distinct = pages.select("fetch_id", "html").dropDuplicates(["fetch_id"])
    parsed = parse_pages(distinct, tags, keep=())
    return parsed.select("fetch_id", F.inline("elements")).drop("next_table", "next_b")
