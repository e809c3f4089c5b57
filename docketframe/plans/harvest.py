"""Detail records and the full harvest: listing rows joined to detail pages.

A detail URL is fetched up to three times; the first usable capture wins. A
capture is usable when its page has an element with id ``mainContent`` (an
empty one counts; '' and loading shells do not). Captures are parsed once and
narrowed to their record before any shuffle, and the chosen records are
written once to the checkpoint folder for the joins and reports that follow; the retry choice is a partial
``min_by`` aggregate per URL, so a URL fetched very many times collapses
map-side; the listing-to-detail lookup is an equi-join on the absolute URL.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import absolute_url, id_from_url
from docketframe.plans import site
from docketframe.plans.listing import ListingBuild
from docketframe.plans.pages import PAGE, with_doc
from docketframe.schemas import RECORD_FIELDS
from docketframe.session import materialize
from docketframe.sources.tables import read_captures

SITE_BASE = "https://www.regs.example.org"
MAX_ATTEMPTS = 3

# Field-level order of the chosen capture: smallest attempt, then earliest fetch, then id.
ATTEMPT_ORDER = ("attempt", "fetched_at", "capture_id")


def detail_captures(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("listing_id").isNull())


def usability_of(captures: DataFrame) -> DataFrame:
    """Every distinct detail capture with a ``usable`` flag (false for null HTML)."""
    pages = detail_captures(captures).select("capture_id", "docket_id", "url", "attempt", "fetched_at", "html")
    return (
        with_doc(pages)
        .select(
            "capture_id",
            "docket_id",
            "url",
            "attempt",
            "fetched_at",
            F.coalesce(site.has_main(PAGE), F.lit(False)).alias("usable"),
        )
        .dropDuplicates(["capture_id"])
    )


def detail_fields_of(captures: DataFrame, max_attempt: int | None = None, exact_labels: bool = False) -> DataFrame:
    """One row per distinct usable detail capture with every field its page
    supplies (title, agency and posted date as the page shows them).
    ``exact_labels`` reads labels as ``site.with_detail_fields`` says."""
    cond = F.col("listing_id").isNull() & F.col("html").isNotNull()
    if max_attempt is not None:
        cond = cond & (F.col("attempt") <= max_attempt)
    pages = captures.where(cond).select("capture_id", "docket_id", "url", "attempt", "fetched_at", "html")
    parsed = with_doc(pages).drop("html").withColumn("_usable", site.has_main(PAGE))
    fields = site.with_detail_fields(parsed, exact_labels).dropDuplicates(["capture_id"])
    return fields.where("_usable").drop("_usable")


def record_columns(title: Column, agency: Column, posted: Column) -> list[Column]:
    """The nested comment record, in field order, from detail fields plus the
    three values a listing supplies."""
    return [
        id_from_url("url").alias("id"),
        F.col("tracking_number"),
        title.alias("title"),
        agency.alias("agency"),
        F.struct(F.col("received_date").alias("received"), posted.alias("posted")).alias("dates"),
        F.col("submitter"),
        F.col("content"),
        F.col("attachments"),
        F.col("document_subtype"),
    ]


def standalone_of(fields: DataFrame) -> DataFrame:
    return fields.select(
        "capture_id", "url", *record_columns(F.col("title"), F.col("agency"), F.col("posted_date"))
    )


def placeholder_of(fields: DataFrame) -> DataFrame:
    empty = F.lit("")
    return fields.select("capture_id", "url", *record_columns(empty, empty, empty))


def choose_attempt(df: DataFrame, payload: list[str]) -> DataFrame:
    """Per url, the row of the earliest usable attempt within the retry budget."""
    within = df.where(F.col("attempt") <= MAX_ATTEMPTS)
    chosen = within.groupBy("url").agg(F.min_by(F.struct(*payload), F.struct(*ATTEMPT_ORDER)).alias("c"))
    return chosen.select("url", "c.*")


@dataclass
class Harvest:
    """The full harvest over one captures table, stage by stage (all lazy)."""

    captures: DataFrame
    base: str = SITE_BASE
    listing: ListingBuild = field(init=False)

    def __post_init__(self) -> None:
        self.listing = ListingBuild(self.captures)

    @cached_property
    def usability(self) -> DataFrame:
        return materialize(usability_of(self.captures))

    @cached_property
    def first_good(self) -> DataFrame:
        """url, capture_id, attempt, fetched_at of each URL's chosen capture."""
        usable = self.usability.where("usable")
        return choose_attempt(usable, ["capture_id", "attempt", "fetched_at"])

    @cached_property
    def chosen(self) -> DataFrame:
        """Each URL's chosen capture with its extracted fields."""
        fields = detail_fields_of(self.captures, MAX_ATTEMPTS)
        payload = [c for c in fields.columns if c != "url"]
        return materialize(choose_attempt(fields, payload))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.listing.accepted.withColumn("detail_url", absolute_url(self.base, "url"))

    @cached_property
    def merged(self) -> DataFrame:
        """One row per accepted listing row whose detail URL has a chosen
        capture; listing values replace title, agency and posted date."""
        listing = self.accepted.select(
            "listing_id",
            "seq",
            F.col("detail_url").alias("url"),
            F.col("title").alias("l_title"),
            F.col("agency").alias("l_agency"),
            F.col("posted_date").alias("l_posted"),
        )
        joined = listing.join(self.chosen, "url")
        return joined.select(
            "listing_id",
            "seq",
            *record_columns(F.col("l_title"), F.col("l_agency"), F.col("l_posted")),
            "capture_id",
            "docket_id",
            "fetched_at",
            F.col("agency").alias("page_agency"),
            F.col("posted_date").alias("page_posted_date"),
        )

    @cached_property
    def full(self) -> DataFrame:
        return self.merged.select("listing_id", "seq", *RECORD_FIELDS)

    @cached_property
    def completed_urls(self) -> DataFrame:
        """Detail URLs with a chosen capture, learnt without extracting any record."""
        return self.first_good.select(F.col("url").alias("detail_url"))

    @cached_property
    def failed(self) -> DataFrame:
        """Accepted listing rows whose detail URL has no chosen capture."""
        attempts = self.captures.select("url", "capture_id").groupBy("url").agg(
            F.count_distinct("capture_id").alias("attempts")
        )
        missing = self.accepted.join(self.completed_urls, "detail_url", "left_anti")
        return missing.join(attempts.withColumnRenamed("url", "detail_url"), "detail_url", "left").select(
            "listing_id", "seq", "id", "url", "detail_url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")
        )

    @cached_property
    def counts(self) -> DataFrame:
        """Per listing: declared total and cards listed, rejected, completed, failed."""
        cards = self.listing.kept.groupBy("listing_id").agg(
            F.count(F.lit(1)).alias("listed"), F.count("reason").alias("rejected")
        )
        completed = (
            self.accepted.join(self.completed_urls, "detail_url", "left_semi")
            .groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("completed"))
        )
        totals = self.listing.totals.select("listing_id", F.col("total").alias("declared"))
        counted = totals.join(cards, "listing_id", "left").join(completed, "listing_id", "left")
        return counted.na.fill(0, ["listed", "rejected", "completed"]).withColumn(
            "failed", F.col("listed") - F.col("rejected") - F.col("completed")
        )

    @cached_property
    def orphans(self) -> DataFrame:
        """Chosen detail captures that no accepted listing row leads to."""
        listed = self.accepted.select(F.col("detail_url").alias("url")).distinct()
        chosen = self.usability.where("usable")
        first = choose_attempt(chosen, ["capture_id", "attempt", "fetched_at", "docket_id"])
        return first.join(listed, "url", "left_anti").select(
            "url", id_from_url("url").alias("comment_id"), "capture_id", "docket_id"
        )

    @cached_property
    def comment_set(self) -> DataFrame:
        """One row per comment id: among merged rows, the one whose chosen
        capture was fetched last (ties: smallest listing_id, then seq)."""
        order = F.struct(-F.unix_micros("fetched_at"), F.col("listing_id"), F.col("seq"))
        best = self.merged.groupBy("id").agg(F.min_by(F.struct(*self.merged.columns), order).alias("r"))
        return best.select("r.*")


# -- queries over a data directory ---------------------------------------------------
def harvest(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> Harvest:
    return Harvest(read_captures(spark, data_dir), base)


def first_good_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail URL, the earliest usable capture within three attempts."""
    return harvest(spark, data_dir).first_good


def standalone_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A nested comment record from every usable detail capture on its own."""
    return standalone_of(detail_fields_of(read_captures(spark, data_dir)))


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """As standalone_comments, with the listing-supplied fields left as ''."""
    return placeholder_of(detail_fields_of(read_captures(spark, data_dir)))


def full_comments(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Merged nested comment records, one per matched listing row."""
    return harvest(spark, data_dir, base).full


def failed_details(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Accepted listing rows whose detail page has no usable capture in budget."""
    return harvest(spark, data_dir, base).failed


def harvest_counts(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Per listing: declared, listed, rejected, completed and failed counts."""
    return harvest(spark, data_dir, base).counts


def orphan_details(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Successfully captured detail pages that no accepted listing row leads to."""
    return harvest(spark, data_dir, base).orphans
