"""Versions of recrawled comment pages, on made-up pages."""

from __future__ import annotations

from docketframe.plans.history import versions_of
from pages_fixture import BASE, T0, capture, detail_page, frame

DAY = 24 * 60


def test_a_version_starts_where_the_record_changes(spark):
    url = f"{BASE}/comment/A"
    first, edited = detail_page(), detail_page(title="Edited", tracking="")
    pages = [(0, first), (5, first + "<!-- moved -->"), (DAY, first), (DAY + 1, edited), (2 * DAY, None), (3 * DAY, edited), (3 * DAY + 1, first)]
    rows = [capture(i, url, page, attempt=i + 1, minutes=at) for i, (at, page) in enumerate(pages)]
    rows += [rows[3], rows[0], capture(90, f"{BASE}/comment/B", first)]
    found = versions_of(frame(spark, rows[::-1])).orderBy("url", "version").collect()
    assert [(r.id, r.version, r.captures, r.changed, r.title) for r in found] == [
        ("A", 1, 3, [], "Detail"),
        ("A", 2, 2, ["tracking_number", "title"], "Edited"),
        ("A", 3, 1, ["tracking_number", "title"], "Detail"),
        ("B", 1, 1, [], "Detail"),
    ]
    minutes = spark.createDataFrame([(T0,)], "at timestamp").first().at
    assert [None if r.valid_to is None else (r.valid_to - minutes).total_seconds() / 60 for r in found] == [DAY + 1, 3 * DAY + 1, None, None]


def test_captures_at_the_same_time_go_by_id_and_null_differs_from_empty(spark):
    url = f"{BASE}/comment/A"
    empty, absent = detail_page(tracking=""), detail_page().replace("Tracking Number", "Other")
    rows = [capture(2, url, absent), capture(1, url, empty)]
    found = versions_of(frame(spark, rows)).orderBy("version").collect()
    assert [(r.tracking_number, r.changed) for r in found] == [("", []), (None, ["tracking_number"])]
    assert versions_of(frame(spark, [])).count() == 0
