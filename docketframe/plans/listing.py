"""Rebuild ordered comment listings from captured listing pages.

The crawler walks a listing from page 1, reading every card, turning the page
while a next-page button exists, and stopping at the declared total. Here the
same rules run over captured pages of any number of listings at once:

1. each listing page is parsed once and narrowed to its cards, its next-page
   flag and its results banner;
2. one capture per (listing_id, page_no) is chosen: earliest fetched_at, then
   smallest capture_id (a partial aggregate, so hot re-fetched pages collapse
   map-side); the chosen pages are written once to the checkpoint folder, so
   the later stages never parse a page again;
3. the reachable run of pages is found with anti-joins and aggregates instead
   of a per-listing window, and pages meet their listing's limit in joins that
   deal one listing to many tasks, so a huge listing is not one task;
4. pages get the position of their first card from a blocked prefix sum of card
   counts, and pages past the declared total go;
5. only then do the cards join in, by page: they are numbered (``seq``), cut at
   the total and validated; rejected cards keep their ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import parse_count
from docketframe.operators.ordering import exclusive_prefix_sum
from docketframe.operators.skew import spread_join
from docketframe.plans import site
from docketframe.plans.pages import with_doc
from docketframe.session import materialize
from docketframe.sources.tables import read_captures

CARD_FIELDS = ["title", "url", "id", "agency", "posted_date"]
LISTING_COLUMNS = ["listing_id", "seq", "id", "title", "url", "agency", "posted_date"]


class RejectedCards(RuntimeError):
    """Raised in strict mode when a kept card fails validation."""


def listing_pages_of(captures: DataFrame, exact_labels: bool = False) -> DataFrame:
    """One narrow row per distinct listing capture with HTML: its cards (in
    document order), next-page flag and banner."""
    pages = captures.where(F.col("listing_id").isNotNull() & F.col("html").isNotNull()).select(
        "capture_id", "listing_id", "page_no", "fetched_at", "html"
    )
    fields = site.with_listing_fields(with_doc(pages).drop("html"), exact_labels)
    return fields.withColumn("n_cards", F.size("cards")).dropDuplicates(["capture_id"])


def choose_pages(pages: DataFrame) -> DataFrame:
    """One capture per (listing_id, page_no): earliest fetched_at, then smallest capture_id."""
    payload = [c for c in pages.columns if c not in ("listing_id", "page_no")]
    chosen = pages.groupBy("listing_id", "page_no").agg(
        F.min_by(F.struct(*payload), F.struct("fetched_at", "capture_id")).alias("p")
    )
    return chosen.select("listing_id", "page_no", "p.*")


def totals_of(listing_ids: DataFrame, chosen: DataFrame) -> DataFrame:
    """Declared total per listing, read from the chosen page 1 (0 when unreadable)."""
    first = chosen.where(F.col("page_no") == 1).select("listing_id", "banner")
    return listing_ids.join(first, "listing_id", "left").select(
        "listing_id", "banner", parse_count("banner", site.TOTAL_PATTERN).alias("total")
    )


def reachable_of(chosen: DataFrame) -> DataFrame:
    """listing_id, page_no, capture_id, n_cards and has_next of the chosen pages
    on the unbroken run from page 1: each page present with a card, and every earlier
    page offering a next-page button."""
    good = chosen.where((F.col("n_cards") > 0) & (F.col("page_no") >= 1)).select(
        "listing_id", "page_no", "capture_id", "n_cards", "has_next"
    )
    keys = good.select("listing_id", "page_no")
    candidates = keys.select("listing_id", (F.col("page_no") + 1).alias("gap")).unionByName(
        keys.select("listing_id").distinct().withColumn("gap", F.lit(1))
    )
    first_gap = (
        candidates.join(keys.withColumnRenamed("page_no", "gap"), ["listing_id", "gap"], "left_anti")
        .groupBy("listing_id")
        .agg(F.min("gap").alias("first_gap"))
    )
    stop = good.where(~F.col("has_next")).groupBy("listing_id").agg((F.min("page_no") + 1).alias("stop"))
    limits = first_gap.join(stop, "listing_id", "left").select(
        "listing_id", F.least("first_gap", F.coalesce("stop", "first_gap")).alias("limit")
    )
    within = spread_join(good, limits, ["listing_id"], ["page_no"]).where(F.col("page_no") < F.col("limit"))
    return within.drop("limit")


def page_offsets(reachable: DataFrame, totals: DataFrame) -> DataFrame:
    """Per reachable page that starts within its listing's declared total: the
    number of cards on earlier pages (``offset``) and that total."""
    offsets = exclusive_prefix_sum(
        reachable.select("listing_id", "page_no", "n_cards"), "listing_id", "page_no", "n_cards"
    ).drop("n_cards")
    limited = spread_join(offsets, totals.select("listing_id", "total"), ["listing_id"], ["page_no"])
    return limited.where(F.col("offset") < F.col("total"))


def sequenced_cards(chosen: DataFrame, offsets: DataFrame) -> DataFrame:
    """Cards within the declared total, with ``seq`` = cards on earlier pages + position."""
    return (
        chosen.select("listing_id", "page_no", "cards")
        .join(offsets, ["listing_id", "page_no"])
        .select("listing_id", "offset", "total", F.posexplode("cards").alias("pos", "card"))
        .select(
            "listing_id",
            (F.col("offset") + F.col("pos") + 1).alias("seq"),
            "total",
            *[F.col(f"card.{f}").alias(f) for f in CARD_FIELDS],
            F.col("card.reason").alias("reason"),
        )
        .where(F.col("seq") <= F.col("total"))
    )


@dataclass
class ListingBuild:
    """Every stage of the listing rebuild, each a lazy DataFrame."""

    captures: DataFrame

    @cached_property
    def pages(self) -> DataFrame:
        return listing_pages_of(self.captures)

    @cached_property
    def listing_ids(self) -> DataFrame:
        return self.captures.where(F.col("listing_id").isNotNull()).select("listing_id").distinct()

    @cached_property
    def chosen(self) -> DataFrame:
        """The chosen page of every (listing_id, page_no), narrowed to cards and
        flags; written once to the checkpoint folder because totals, reach and
        sequencing all read it."""
        return materialize(choose_pages(self.pages))

    @cached_property
    def totals(self) -> DataFrame:
        return totals_of(self.listing_ids, self.chosen)

    @cached_property
    def reachable(self) -> DataFrame:
        return reachable_of(self.chosen)

    @cached_property
    def kept(self) -> DataFrame:
        """Cards within reach and within the declared total, valid or not."""
        return sequenced_cards(self.chosen, page_offsets(self.reachable, self.totals))

    @cached_property
    def rejects(self) -> DataFrame:
        return self.kept.where(F.col("reason").isNotNull()).select("listing_id", "seq", "reason")

    @cached_property
    def accepted(self) -> DataFrame:
        return self.kept.where(F.col("reason").isNull()).select(*LISTING_COLUMNS)

    def checked(self, strict: bool) -> DataFrame:
        """Accepted rows; in strict mode the job fails when any card is rejected."""
        if strict and not self.rejects.isEmpty():
            raise RejectedCards("listing cards failed validation; see the rejects table")
        return self.accepted


# -- queries over a data directory -------------------------------------------------
def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat fields of every card on every captured listing page, before any paging rule."""
    pages = listing_pages_of(read_captures(spark, data_dir))
    return pages.select("capture_id", "listing_id", "page_no", F.posexplode("cards").alias("pos", "card")).select(
        "capture_id",
        "listing_id",
        "page_no",
        (F.col("pos") + 1).cast("int").alias("card_pos"),
        *[F.col(f"card.{f}").alias(f) for f in CARD_FIELDS],
    )


def next_page_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured listing page: has cards, offers a next-page button, card count."""
    pages = listing_pages_of(read_captures(spark, data_dir))
    return pages.select(
        "capture_id",
        "listing_id",
        "page_no",
        (F.col("n_cards") > 0).alias("has_cards"),
        "has_next",
        F.col("n_cards").cast("int").alias("cards"),
    )


def declared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the total its page 1 declares (0 when unreadable). Parses no other page."""
    captures = read_captures(spark, data_dir)
    first_pages = listing_pages_of(captures.where(F.col("page_no") == 1))
    return totals_of(ListingBuild(captures).listing_ids, choose_pages(first_pages))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the pages paging from page 1 would read."""
    reach = ListingBuild(read_captures(spark, data_dir)).reachable
    return reach.select("listing_id", "page_no", "capture_id", F.col("n_cards").cast("int").alias("cards"))


def comment_listing(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ordered, capped and validated listing rows of every listing."""
    return ListingBuild(read_captures(spark, data_dir)).checked(strict)


def card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards within the cap that lack a label, the title anchor or its link."""
    return ListingBuild(read_captures(spark, data_dir)).rejects


def listing_from_batches(batches: list[DataFrame]) -> DataFrame:
    """Listings rebuilt from several capture batches read together (UNION ALL):
    every page capture of every batch is input, and page choice keeps the
    earliest fetch, so a later re-fetch of a page changes nothing."""
    union = batches[0]
    for batch in batches[1:]:
        union = union.unionByName(batch)
    return ListingBuild(union).accepted
