"""The HTML shredder's tree rules, on hand-written markup."""

from __future__ import annotations

import pyarrow as pa

from docketframe.operators import shred
from docketframe.operators.shred import shred_page


def text_of(doc: dict, el: dict) -> str:
    return doc["text"][el["ts"] : el["ts"] + el["tl"]]


def find(doc: dict, tag: str) -> list[dict]:
    return [e for e in doc["elements"] if e["tag"] == tag]


def test_text_joins_descendants_and_decodes_entities():
    doc = shred_page('<div class="px-2"> <p>a</p><p>b &amp; c</p> </div>')
    (div,) = find(doc, "div")
    assert text_of(doc, div).strip() == "ab & c"
    assert div["classes"] == ["px-2"]


def test_script_style_and_comments_are_not_text():
    doc = shred_page('<p>x<script>var s = "</p>";</script><!-- note --><style>p{}</style>y</p>')
    (p,) = find(doc, "p")
    assert text_of(doc, p) == "xy"
    assert doc["text"] == "xy"


def test_void_and_self_closing_tags_close_at_once():
    doc = shred_page("<div><br><img src=a.png><span/>t</div>")
    div, br, img, span = doc["elements"]
    assert (div["idx"], div["end"]) == (0, 3)
    assert br["end"] == br["idx"] and img["end"] == img["idx"] and span["end"] == span["idx"]
    assert text_of(doc, div) == "t"


def test_stray_end_tag_is_ignored_and_unclosed_tags_close_at_end():
    doc = shred_page("<div><p>a</span>b<p>c")
    div, p1, p2 = doc["elements"]
    # <p> does not close an open <p>: the second is nested in the first.
    assert p2["idx"] > p1["idx"] and p2["idx"] <= p1["end"]
    assert text_of(doc, div) == "abc"
    assert text_of(doc, p1) == "abc"


def test_end_tag_closes_back_to_nearest_open_element():
    doc = shred_page("<ul><li><b>x</li><li>y</li></ul>")
    ul, li1, b, li2 = doc["elements"]
    assert li1["end"] == b["idx"]
    assert li2["idx"] > li1["end"]
    assert text_of(doc, ul) == "xy"


def test_attributes_last_repeat_wins_and_valueless_is_empty():
    doc = shred_page('<a href="1" href="2" download class="btn  download">z</a>')
    (a,) = doc["elements"]
    attrs = dict(a["attrs"])
    assert attrs["href"] == "2"
    assert attrs["download"] == ""
    assert a["classes"] == ["btn", "download"]


def test_only_string_follows_single_child_chains():
    doc = shred_page("<span><b>Download</b></span><span> Download </span><span>Down<i>load</i></span>")
    spans = find(doc, "span")
    assert [s["only"] for s in spans] == ["Download", " Download ", None]


def test_null_html_gives_no_document():
    assert shred_page(None) is None
    assert shred_page("") == {"text": "", "elements": []}


def test_entities_in_attributes_are_decoded():
    doc = shred_page('<a href="/x?a=1&amp;b=2">q</a>')
    assert dict(doc["elements"][0]["attrs"])["href"] == "/x?a=1&b=2"


def test_pages_of_one_batch_are_shredded_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(shred, "CHARS_AT_ONCE", 100)
    pages = [f"<p>{i}</p>" if i % 7 else None for i in range(60)] + ["<p>" + "x" * 500 + "</p>", ""]
    parts = list(shred._shred_batches(iter([pa.array(pages), pa.array([None], pa.string())])))
    assert max(len(part) for part in parts) < 20
    assert [d and d["text"] for part in parts for d in part.to_pylist()] == [
        html and shred_page(html)["text"] for html in pages[:-1]
    ] + ["", None]


def test_parsed_pages_stay_with_their_rows(spark):
    rows = [(i, None if i % 5 == 0 else f"<p>{i}</p>" + "<b></b>" * 3000) for i in range(300)]
    table = spark.createDataFrame(rows, "id int, html string").coalesce(1)
    found = table.select("id", shred.shred("html")["text"].alias("text")).collect()
    assert [(r.id, r.text) for r in found] == [(i, None if i % 5 == 0 else str(i)) for i in range(300)]
