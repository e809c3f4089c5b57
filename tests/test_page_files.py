"""Saved pages come back to the last character."""

from __future__ import annotations

from docketframe.plans.harvest import detail_fields_of, standalone_of
from docketframe.sources.page_files import as_captures, read_page_files
from pages_fixture import BASE, detail_page

PAGES = {
    "a.html": "\r\n <p>one\r\ntwo\rthree\n</p>\n\n",
    "b b+%20.html": " \t ",
    "ü.html": "Ünïcode  🙂\x00 end",
    "large.html": "<p>line</p>\n" * 50_000,
    "unlisted.html": "x",
}


def test_content_is_unchanged(spark, tmp_path):
    for name, html in PAGES.items():
        (tmp_path / name).write_bytes(html.encode())
    listed = [(i, f"/{i}", name) for i, name in enumerate(["a.html", "b b+%20.html", "ü.html", "large.html", "a.html", "gone.html", None])]
    urls = spark.createDataFrame(listed, "capture_id long, url string, file string")
    found = read_page_files(spark, str(tmp_path), urls)
    assert found.columns == ["capture_id", "url", "html"]
    assert {r.capture_id: r.html for r in found.collect()} == {i: PAGES.get(name) for i, _, name in listed}


def test_extraction_jobs_take_saved_pages(spark, tmp_path):
    (tmp_path / "p.html").write_text(detail_page(title="Saved"))
    urls = spark.createDataFrame([(1, f"{BASE}/comment/A-1", "p.html"), (2, f"{BASE}/comment/A-2", "q.html")], "capture_id long, url string, file string")
    captures = as_captures(read_page_files(spark, str(tmp_path), urls))
    (row,) = standalone_of(detail_fields_of(captures)).collect()
    assert (row.capture_id, row.id, row.title) == (1, "A-1", "Saved")
