"""What a stopped crawl still needs, on made-up pages."""

from __future__ import annotations

from docketframe import schemas
from docketframe.plans.fetch_queue import queue_of
from pages_fixture import BASE, T0, capture, card, detail_page, frame, listing_page


def test_missing_pages_and_files_are_queued_with_their_tries(spark):
    def listing(capture_id, name, page, html):
        return capture(capture_id, f"{BASE}/{name}", html, listing_id=name, page_no=page)

    block = '<div class="card-block"><h3 class="h5">File</h3><a class="download" href="{}">Download</a></div>'
    files = "".join(block.format(name) for name in ("got.pdf", "failed.pdf", "new.pdf"))
    rows = [
        listing(1, "more", 1, listing_page([card("C-1"), card("C-2")])),
        listing(2, "more", 2, None),
        listing(3, "broken", 1, None),
        listing(4, "last", 1, listing_page([card("C-3"), card("")], next_button=False)),
        listing(5, "full", 1, listing_page([card("C-4", href="/elsewhere")], total="of 1 results")),
        capture(10, f"{BASE}/comment/C-1", detail_page(blocks=files)),
        capture(11, f"{BASE}/comment/C-2", None, attempt=1),
        capture(12, f"{BASE}/comment/C-2", None, attempt=2),
        capture(12, f"{BASE}/comment/C-2", None, attempt=2),
        capture(13, f"{BASE}/comment/C-3", None, attempt=3),
    ]
    fetches = spark.createDataFrame(
        [(1, "got.pdf", "C-1", "application/pdf", 9, 1, None, T0), (2, "failed.pdf", "C-1", None, None, None, None, T0)],
        schemas.ATTACHMENT_FILES,
    )
    queue = {tuple(r) for r in queue_of(frame(spark, rows), fetches).collect()}
    assert queue == {
        ("listing", "more", 2, 1),
        ("listing", "broken", 1, 1),
        ("detail", f"{BASE}/comment/C-2", None, 2),
        ("detail", f"{BASE}/comment/C-4", None, 0),
        ("attachment", "failed.pdf", None, 1),
        ("attachment", "new.pdf", None, 0),
    }
