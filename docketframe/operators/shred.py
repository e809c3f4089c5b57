"""Shred captured HTML into an element array, a bounded part of an Arrow batch at a time.

This is the only Python in the hot path. It tokenizes each page with the
standard library's ``html.parser`` and builds the element tree the way a
lenient HTML tree builder does, but it makes no extraction decisions: every
selector, label and rule lives in Spark expressions (see
``docketframe.functions.select``). The result per page is

    doc: struct<text: string, elements: array<element>>

``text`` is the page's visible text: every text node in document order with
comments and script, style and template content left out, entities decoded.
Each element carries

    idx       document (pre-)order, 0-based
    end       idx of its last descendant (idx itself when it has none), so
              d is inside a exactly when a.idx < d.idx <= a.end, and the
              descendants of a are the contiguous slice idx+1 .. end
    tag       lower-case tag name
    classes   whitespace-split class attribute, [] when absent
    attrs     attribute map; a valueless attribute is '', the last repeat wins
    ts, tl    the element's text is substring(text, ts + 1, tl)
    only      the element's sole string: its only child's text when that child
              is a text node, or the sole string of its only child element;
              null otherwise

Tree rules: void elements and ``<x/>`` close at once; an end tag closes back
to the nearest open element of that name, and is ignored when none is open;
``<p>`` and ``<li>`` do not close their predecessors; whatever is still open
closes at the end of input. Null HTML gives a null document.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content (HTML void elements plus obsolete ones a
# lenient tree builder treats the same way).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose strings are not page text.
NON_TEXT_TAGS = frozenset({"script", "style", "template"})

ELEMENT_TYPE = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.IntegerType()),
        T.StructField("tl", T.IntegerType()),
        T.StructField("only", T.StringType()),
    ]
)

DOC_TYPE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("elements", T.ArrayType(ELEMENT_TYPE)),
    ]
)

_ARROW_ELEMENT = pa.struct(
    [
        ("idx", pa.int32()),
        ("end", pa.int32()),
        ("tag", pa.string()),
        ("classes", pa.list_(pa.string())),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("ts", pa.int32()),
        ("tl", pa.int32()),
        ("only", pa.string()),
    ]
)
_ARROW_DOC = pa.struct([("text", pa.string()), ("elements", pa.list_(_ARROW_ELEMENT))])

# A page's elements take some fifty times its size while they are Python
# objects, so a worker holds those of about this many characters of HTML at once.
CHARS_AT_ONCE = 1 << 19

# Child markers used while a page is being built.
_TEXT, _ELEMENT = 0, 1


class _TreeBuilder(HTMLParser):
    """Turn tokenizer events into a flat, document-ordered element list."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.chunks: list[str] = []
        self.size = 0
        self.elements: list[dict] = []
        # Open elements: [element index, tag, child count, sole child].
        self.stack: list[list] = []
        self.closed_void: list[str] = []
        self.hidden = 0

    # -- helpers ---------------------------------------------------------
    def _add_child(self, kind: int, value) -> None:
        if self.stack:
            top = self.stack[-1]
            top[2] += 1
            top[3] = (kind, value)

    def _open(self, tag: str, attrs) -> None:
        amap: dict[str, str] = {}
        for key, value in attrs:
            amap[key] = "" if value is None else value
        cls = amap.get("class")
        idx = len(self.elements)
        self.elements.append(
            {
                "idx": idx,
                "end": idx,
                "tag": tag,
                "classes": cls.split() if cls else [],
                "attrs": list(amap.items()),
                "ts": self.size,
                "tl": 0,
                "only": None,
            }
        )
        self._add_child(_ELEMENT, idx)
        self.stack.append([idx, tag, 0, None])
        if tag in NON_TEXT_TAGS:
            self.hidden += 1

    def _pop(self) -> None:
        idx, tag, count, child = self.stack.pop()
        el = self.elements[idx]
        el["end"] = len(self.elements) - 1
        el["tl"] = self.size - el["ts"]
        if count == 1:
            kind, value = child
            el["only"] = value if kind == _TEXT else self.elements[value]["only"]
        if tag in NON_TEXT_TAGS:
            self.hidden -= 1

    def _close_to(self, tag: str) -> None:
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos][1] == tag:
                while len(self.stack) > pos:
                    self._pop()
                return

    # -- tokenizer events -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._pop()
            self.closed_void.append(tag)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        self._pop()

    def handle_endtag(self, tag):
        if tag in self.closed_void:
            self.closed_void.remove(tag)
            return
        self._close_to(tag)

    def handle_data(self, data):
        self._add_child(_TEXT, data)
        if not self.hidden:
            self.chunks.append(data)
            self.size += len(data)

    def handle_comment(self, data):
        self._add_child(_TEXT, data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.handle_data(data[6:])

    def finish(self) -> dict:
        self.close()
        while self.stack:
            self._pop()
        return {"text": "".join(self.chunks), "elements": self.elements}


def shred_page(html: str | None) -> dict | None:
    """Build the document value for one page (plain Python, for tests)."""
    if html is None:
        return None
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


def _shred_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The documents of all pages in order, in parts of about ``CHARS_AT_ONCE``
    however many pages a batch holds."""
    for pages in batches:
        docs, chars = [], 0
        for page in pages:
            html = page.as_py()
            docs.append(shred_page(html))
            chars += len(html or "")
            if chars >= CHARS_AT_ONCE:
                yield pa.array(docs, type=_ARROW_DOC)
                docs, chars = [], 0
        yield pa.array(docs, type=_ARROW_DOC)


# Executors need not have this package installed: the tokenizer travels with
# the UDF by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Deterministic, so Spark can reuse one parse (the exchange right after it)
# in every branch of a plan. Callers never filter on the document directly:
# such a filter would be pushed beneath the projection and parse each page a
# second time. Flags derived from it are filtered after the next exchange.
_shred_udf = F.arrow_udf(_shred_batches, DOC_TYPE)


def shred(html: Column | str) -> Column:
    """Column of ``DOC_TYPE`` parsed from an HTML string column."""
    return _shred_udf(F.col(html) if isinstance(html, str) else html)


# Streams cannot reuse an exchange, so there the parse is marked
# non-deterministic instead: filters on its output then stay above it.
_shred_once_udf = F.arrow_udf(_shred_batches, DOC_TYPE).asNondeterministic()


def shred_once(html: Column | str) -> Column:
    """As ``shred``, but never evaluated twice for a row by filter pushdown."""
    return _shred_once_udf(F.col(html) if isinstance(html, str) else html)
