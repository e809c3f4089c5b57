"""The comment register: exact labels, types and the listed flag, on made-up pages."""

from __future__ import annotations

import datetime as dt

from docketframe.plans.register import register_of
from pages_fixture import BASE, capture, card, detail_page, frame, li, listing_page


def test_text_inside_a_value_never_passes_for_a_label(spark):
    submitter = (
        li("Organization Name", "City of Alder") + li("City", " Birch\n") + li("Mailing Address 2", "Unit 2")
        + li("Country", "Country Name") + '<li><label>ZIP/Postal Code</label></li><li>State or Province: <p class="mb-0">no</p></li>'
    )
    details = li("Posted Date of the form", "Jan 1, 2020") + li("Posted Date", "Mar 6, 2024") + li("Received Date", "soon")
    page = detail_page(submitter=submitter, details=details)
    (row,) = register_of(frame(spark, [capture(1, f"{BASE}/comment/AID-7", page)])).collect()
    assert (row.organization, row.city, row.line1, row.line2) == ("City of Alder", "Birch", None, "Unit 2")
    assert (row.country, row.zip, row.state, row.name) == ("Country Name", None, None, None)
    assert (row.posted_day, row.received_day, row.document_subtype) == (dt.date(2024, 3, 6), None, None)
    assert (row.id, row.docket_id, row.content, row.listed) == ("AID-7", "D-1", "ab & c", False)


def test_listed_follows_the_id_on_the_card_not_its_link(spark):
    cards = [card("AID-7", agency="NIDR ID", href="/elsewhere"), card("", title="ID AID-9"), card("AID-8", drop="id")]
    rows = [capture(i, f"{BASE}/comment/AID-{i}", detail_page()) for i in (7, 8, 9)]
    rows.append(capture(20, f"{BASE}/list", listing_page(cards), listing_id="L", page_no=1))
    found = {r.id: r.listed for r in register_of(frame(spark, rows)).collect()}
    assert found == {"AID-7": True, "AID-8": False, "AID-9": False}


def test_each_url_has_the_first_usable_attempt(spark):
    url = f"{BASE}/comment/A"
    rows = [
        capture(1, url, None, attempt=1),
        capture(2, url, detail_page(title="Second"), attempt=2, minutes=9),
        capture(2, url, detail_page(title="Second"), attempt=2, minutes=9),
        capture(3, url, detail_page(title="Third"), attempt=3, minutes=1),
        capture(4, f"{BASE}/comment/B", detail_page(), attempt=4),
    ]
    assert [(r.url, r.title) for r in register_of(frame(spark, rows)).collect()] == [(url, "Second")]
