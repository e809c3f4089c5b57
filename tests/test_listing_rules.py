"""Paging, cap, validation and retry rules on made-up listing and detail captures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketframe.plans.harvest import Harvest
from docketframe.plans.listing import ListingBuild, RejectedCards, page_offsets, reachable_of
from pages_fixture import BASE, capture, card, detail_page, frame, listing_page


def listing_rows(spark, pages):
    rows = [capture(i + 1, f"{BASE}/docket/L?page={p}", h, listing_id="L", page_no=p, minutes=i)
            for i, (p, h) in enumerate(pages)]
    return ListingBuild(frame(spark, rows))


def ids(df, col="id"):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_pages_run_until_a_gap(spark):
    build = listing_rows(spark, [(1, listing_page([card("A-1")])), (2, listing_page([card("A-2")])),
                                 (4, listing_page([card("A-4")]))])
    assert ids(build.accepted) == ["A-1", "A-2"]
    assert [r.seq for r in build.accepted.orderBy("seq").collect()] == [1, 2]


def test_paging_stops_after_a_page_without_next_button(spark):
    build = listing_rows(spark, [(1, listing_page([card("A-1")], next_button=False)), (2, listing_page([card("A-2")]))])
    assert ids(build.accepted) == ["A-1"]


def test_a_cardless_page_ends_the_run(spark):
    build = listing_rows(spark, [(1, listing_page([card("A-1")])), (2, listing_page([])), (3, listing_page([card("A-3")]))])
    assert ids(build.accepted) == ["A-1"]


def test_missing_first_page_gives_no_rows(spark):
    build = listing_rows(spark, [(2, listing_page([card("A-2")]))])
    assert build.accepted.count() == 0 and build.reachable.count() == 0


def test_cap_cuts_mid_page_and_zero_total_gives_nothing(spark):
    cards = [card(f"A-{i}") for i in range(1, 5)]
    capped = listing_rows(spark, [(1, listing_page(cards[:2], total="of 3 results")), (2, listing_page(cards[2:]))])
    assert ids(capped.accepted) == ["A-1", "A-2", "A-3"]
    unread = listing_rows(spark, [(1, listing_page(cards, total="of 1,000 results"))])
    assert unread.accepted.count() == 0 and unread.totals.first().total == 0


def test_rejected_cards_keep_their_position(spark):
    cards = [card("A-1"), card("A-2", drop="posted"), card("A-3", drop="href"), card("A-4", drop="anchor")]
    build = listing_rows(spark, [(1, listing_page(cards))])
    assert [(r.seq, r.reason) for r in build.rejects.orderBy("seq").collect()] == [
        (2, "missing_posted"), (3, "missing_href"), (4, "missing_anchor")
    ]
    assert ids(build.accepted) == ["A-1"]
    with pytest.raises(RejectedCards):
        build.checked(strict=True)


def test_duplicate_cards_are_kept_and_refetched_pages_use_the_earliest(spark):
    first = listing_page([card("A-1"), card("A-1")])
    later = listing_page([card("B-9")])
    rows = [capture(2, f"{BASE}/l", later, listing_id="L", page_no=1, minutes=5),
            capture(1, f"{BASE}/l", first, listing_id="L", page_no=1, minutes=0)]
    assert ids(ListingBuild(frame(spark, rows)).accepted) == ["A-1", "A-1"]


def harvest_of(spark, details):
    """One listing page with cards C-1..C-3 and the given detail captures."""
    page = listing_page([card("C-1"), card("C-2"), card("C-3", href=f"{BASE}/comment/C-3")])
    rows = [capture(100, f"{BASE}/l", page, listing_id="L", page_no=1)] + details
    return Harvest(frame(spark, rows))


def test_first_usable_attempt_within_three_wins(spark):
    url1, url2 = f"{BASE}/comment/C-1", f"{BASE}/comment/C-2"
    shell = "<html><body><div>Loading</div></body></html>"
    h = harvest_of(spark, [
        capture(1, url1, None, attempt=1, status=503),
        capture(2, url1, shell, attempt=2),
        capture(3, url1, detail_page(tracking="second"), attempt=3),
        capture(4, url1, detail_page(tracking="later"), attempt=1, minutes=90),
        capture(5, url2, "", attempt=1),
        capture(6, url2, None, attempt=2),
        capture(7, url2, None, attempt=3),
        capture(8, url2, detail_page(), attempt=4),
    ])
    chosen = {r.url: (r.capture_id, r.attempt) for r in h.first_good.collect()}
    assert chosen == {url1: (4, 1)}
    full = h.full.orderBy("seq").collect()
    assert [(r.seq, r.id, r.tracking_number) for r in full] == [(1, "C-1", "later")]
    # Listing values replace the page's title and agency.
    assert full[0].title == "Comment" and full[0].agency == "CWPA" and full[0].dates.posted == "Mar 1, 2024"
    failed = {r.seq: (r.detail_url, r.attempts) for r in h.failed.collect()}
    assert failed == {2: (url2, 4), 3: (f"{BASE}{BASE}/comment/C-3", 0)}
    (counts,) = h.counts.collect()
    assert (counts.declared, counts.listed, counts.rejected, counts.completed, counts.failed) == (10, 3, 0, 1, 2)


def test_one_huge_listing_is_spread_over_tasks(spark):
    """With broadcasts and adaptive plans off, pages of one listing meet its limit and total in many tasks."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ["-1", "false", "8"]):
        spark.conf.set(name, value)
    try:
        pages = spark.range(1, 3001).selectExpr(
            "if(id <= 1000, 'hot', concat('L', id)) AS listing_id", "cast(if(id <= 1000, id, 1) AS int) AS page_no",
            "id AS capture_id", "2 AS n_cards", "true AS has_next")
        reach = reachable_of(pages)
        totals = reach.select("listing_id").distinct().withColumn("total", F.lit(1500))
        offsets = page_offsets(reach, totals)
        for rows, kept in ((reach, 1000), (offsets, 750)):
            per_task = [r["count"] for r in rows.where("listing_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
            assert sum(per_task) == kept and max(per_task) < kept / 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
