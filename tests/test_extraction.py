"""Field extraction from made-up detail pages, against hand-derived values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketframe.plans import site
from docketframe.plans.harvest import detail_fields_of, standalone_of
from docketframe.plans.pages import with_doc
from pages_fixture import detail_page, frame, li, capture


def extract(spark, htmls):
    rows = [capture(i + 1, f"https://x.example/comment/C-{i + 1}", h) for i, h in enumerate(htmls)]
    out = standalone_of(detail_fields_of(frame(spark, rows))).orderBy("capture_id").collect()
    return out


def test_basic_record(spark):
    sub = li("Submitter Name", "Ana Li") + li("Mailing Address", "1 Main St") + li("ZIP/Postal Code", "01234")
    (r,) = extract(spark, [detail_page(submitter=sub)])
    assert r.id == "C-1"
    assert r.title == "Detail" and r.agency == "Office" and r.tracking_number == "trk-1"
    assert r.content == "ab & c"
    assert r.dates.received == "Mar 5, 2024" and r.dates.posted == "Mar 6, 2024"
    assert r.document_subtype == "Public Comment"
    assert r.submitter.name == "Ana Li" and r.submitter.organization is None
    assert r.submitter.address.zip == "01234" and r.attachments == []


def test_label_is_a_substring_of_the_whole_item(spark):
    # Only 'Mailing Address 2' exists: it also answers 'Mailing Address'.
    # An organization named 'City of Alder' comes before the City item.
    sub = li("Organization Name", "City of Alder") + li("Mailing Address 2", "Suite 4") + li("City", "Birch")
    (r,) = extract(spark, [detail_page(submitter=sub)])
    assert r.submitter.address.line1 == "Suite 4" and r.submitter.address.line2 == "Suite 4"
    assert r.submitter.address.city == "City of Alder"


def test_missing_tab_keeps_structs_with_null_leaves(spark):
    (r,) = extract(spark, [detail_page(submitter=None)])
    assert r.submitter is not None and r.submitter.address is not None
    assert all(v is None for v in (r.submitter.name, r.submitter.organization, r.submitter.representative))
    assert all(v is None for v in r.submitter.address)


def test_tracking_number_is_first_value_in_block(spark):
    html = detail_page().replace(
        '<h2>Tracking Number</h2><p class="mb-0">trk-1</p>', '<p class="mb-0">x</p><h2>Tracking Number</h2><p class="mb-0">t</p>'
    )
    (r,) = extract(spark, [html])
    assert r.tracking_number == "x"


def test_empty_main_content_is_usable_with_null_fields(spark):
    (r,) = extract(spark, ['<main id="mainContent"></main>'])
    assert r.title is None and r.content is None and r.tracking_number is None
    assert r.attachments == [] and r.dates.received is None


def test_shells_and_empty_pages_are_not_usable(spark):
    rows = extract(spark, ["", "<html><body>Loading...</body></html>"])
    assert rows == []


def test_attachments_and_download_links(spark):
    blocks = (
        '<div class="card-block"><h3 class="h5">A</h3><a href="/f/1" class="btn download">get</a><a href="/f/2" class="download">x</a></div>'
        '<div class="card-block"><h3 class="h5">B</h3><a href="/f/3"><span>Download</span></a></div>'
        '<div class="card-block"><h3 class="h5">C</h3><a href="/f/4" class="download-btn">x</a><a download href="/f/5">x</a>'
        '<a href="/f/6"><span> Download </span></a><a class="download">no href</a></div>'
        '<div class="card-block"><h3 class="h5">  </h3><a class="download" href="/f/7">x</a></div>'
        '<div class="card-block"><div class="card-block"><h3 class="h5">N</h3><a class="download" href="/f/8">x</a></div></div>'
    )
    (r,) = extract(spark, [detail_page(blocks=blocks)])
    got = [(a.title, a.url) for a in r.attachments]
    assert got == [("A", "/f/1"), ("B", "/f/3"), ("C", ""), ("N", "/f/8"), ("N", "/f/8")]


def test_id_is_text_after_last_slash(spark):
    rows = [
        capture(1, "https://x.example/comment/X-1/", detail_page()),
        capture(2, "https://x.example/comment/X-1?p=2", detail_page()),
    ]
    out = standalone_of(detail_fields_of(frame(spark, rows))).orderBy("capture_id").collect()
    assert [r.id for r in out] == ["", "X-1?p=2"]


def test_listing_fields_and_label_removal(spark):
    from pages_fixture import card, listing_page

    html = listing_page(
        [
            card("AID-7", agency="Water Protection Agency"),
            '<div class="card card-type-comment"><h3 class="card-title"><a href="/c/1">T</a></h3><ul>'
            "<li>Agency USAID</li><li>Posted Jan 2, 2024</li><li>ID Z-1</li></ul></div>",
        ]
    )
    df = with_doc(frame(spark, [capture(1, "u", html, listing_id="L", page_no=1)]))
    (row,) = site.with_listing_fields(df).collect()
    first, second = row.cards
    assert first.id == "A-7" and first.agency == "Water Protection" and first.reason is None
    assert second.id == "Agency USA"
    assert row.has_next and row.banner == "Showing page 1 of 10 results"


@pytest.mark.parametrize(
    "banner,total", [("of 42 results", 42), ("of 1,234 results", 0), ("of 1 result", 0), (None, 0)]
)
def test_declared_total(spark, banner, total):
    from docketframe.plans.listing import ListingBuild
    from pages_fixture import card, listing_page

    html = listing_page([card("A-1")], total=banner)
    caps = frame(spark, [capture(1, "u", html, listing_id="L", page_no=1)])
    (row,) = ListingBuild(caps).totals.collect()
    assert row.total == total
