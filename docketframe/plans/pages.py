"""Generic page jobs: shredding, headings, links and readiness.

Pages are parsed once, right after the scan and any cheap filters; extraction
then narrows each page to a few columns before anything is shuffled, so HTML
and element arrays never cross an exchange. Redelivered captures repeat a
capture_id with identical values, so copies are removed on the narrow
extracted rows (a map-side partial aggregate collapses hot copies early).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.select import Page, has_attr, tag_is
from docketframe.operators.shred import shred
from docketframe.plans import site
from docketframe.sources.tables import read_captures

PAGE = Page("doc")


def with_doc(df: DataFrame, html: str = "html") -> DataFrame:
    """Add the shredded ``doc`` column (parses each page exactly once)."""
    return df.withColumn("doc", shred(html))


def capture_kind() -> F.Column:
    return F.when(F.col("listing_id").isNotNull(), F.lit("listing")).otherwise(F.lit("detail"))


def page_elements_of(captures: DataFrame) -> DataFrame:
    """One row per element of every distinct non-null page."""
    pages = captures.where(F.col("html").isNotNull()).select("capture_id", "url", "html").dropDuplicates(["capture_id"])
    return with_doc(pages).select("capture_id", "url", F.inline("doc.elements")).select(
        "capture_id",
        "url",
        F.col("idx"),
        F.col("end").alias("end_idx"),
        "tag",
        "attrs",
        "classes",
        F.col("ts").alias("text_start"),
        F.col("tl").alias("text_len"),
        F.col("only").alias("only_string"),
    )


def page_headings_of(captures: DataFrame) -> DataFrame:
    pages = with_doc(captures.where(F.col("html").isNotNull()).select("capture_id", "html"))
    out = pages.select("capture_id", PAGE.text_of(PAGE.first(tag_is("h1"))).alias("heading"))
    return out.dropDuplicates(["capture_id"])


def page_links_of(captures: DataFrame) -> DataFrame:
    pages = with_doc(captures.where(F.col("html").isNotNull()).select("capture_id", "html"))
    links = pages.select(
        "capture_id",
        F.transform(PAGE.all(lambda e: tag_is("a")(e) & has_attr("href")(e)), lambda e: e["attrs"]["href"]).alias(
            "hrefs"
        ),
    ).dropDuplicates(["capture_id"])
    return links.select("capture_id", F.posexplode("hrefs").alias("pos", "href")).select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("pos"), "href"
    )


def ready_pages_of(captures: DataFrame) -> DataFrame:
    pages = with_doc(captures.select("capture_id", "url", "listing_id", "html"))
    ready = F.when(F.col("listing_id").isNotNull(), site.has_cards(PAGE)).otherwise(site.has_main(PAGE))
    return pages.select(
        "capture_id", "url", capture_kind().alias("kind"), F.coalesce(ready, F.lit(False)).alias("ready")
    ).dropDuplicates(["capture_id"])


# -- queries over a data directory -------------------------------------------------
def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element table of every captured page: tag, attributes, classes, the
    nesting interval (idx, end_idx) and the span of its text."""
    return page_elements_of(read_captures(spark, data_dir))


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the first h1 of every captured page (null without one)."""
    return page_headings_of(read_captures(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every a[href] of every captured page, numbered in document order."""
    return page_links_of(read_captures(spark, data_dir))


def ready_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each capture is a usable detail or listing page."""
    return ready_pages_of(read_captures(spark, data_dir))
