"""Single-field jobs over usable detail captures, and record-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.plans import site
from docketframe.plans.export import records_to_json
from docketframe.plans.harvest import SITE_BASE, harvest
from docketframe.plans.pages import PAGE, with_doc
from docketframe.sources.tables import read_captures


def _parsed(captures: DataFrame) -> DataFrame:
    """Detail pages with HTML, parsed, with a ``_usable`` flag to filter on
    after the per-capture dedupe (never on the parse itself)."""
    pages = captures.where(F.col("listing_id").isNull() & F.col("html").isNotNull()).select("capture_id", "html")
    return with_doc(pages).drop("html").withColumn("_usable", site.has_main(PAGE))


def _usable(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["capture_id"]).where("_usable").drop("_usable")


def _fields(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    fields = site.with_detail_fields(_parsed(read_captures(spark, data_dir)))
    return _usable(fields.select("capture_id", "_usable", *cols))


def tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking number of every usable detail capture."""
    return _fields(spark, data_dir, "tracking_number")


def document_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document subtype, received and posted date of every usable detail capture."""
    return _fields(spark, data_dir, "document_subtype", "received_date", "posted_date")


def submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested submitter (name, organization, representative, address)."""
    return _fields(spark, data_dir, "submitter")


def comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of every usable detail capture."""
    return _fields(spark, data_dir, "content")


def comment_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attachment block: title and first download link (or '')."""
    blocks = _fields(spark, data_dir, "attachments")
    return blocks.select("capture_id", F.posexplode("attachments").alias("pos", "att")).select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("pos"), "att.title", "att.url"
    )


def download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every download link on every usable detail capture, in document order."""
    pages = _parsed(read_captures(spark, data_dir))
    hrefs = F.transform(site.download_links(PAGE), lambda a: a["attrs"]["href"])
    links = _usable(pages.select("capture_id", "_usable", hrefs.alias("h")))
    return links.select("capture_id", F.posexplode("h").alias("pos", "href")).select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("pos"), "href"
    )


def listing_detail_mismatch(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Merged comments whose card and detail page disagree on agency or posted date."""
    merged = harvest(spark, data_dir, base).merged
    pairs = F.array(
        F.struct(F.lit("agency").alias("field"), F.col("agency").alias("lv"), F.col("page_agency").alias("pv")),
        F.struct(
            F.lit("posted_date").alias("field"), F.col("dates.posted").alias("lv"), F.col("page_posted_date").alias("pv")
        ),
    )
    return (
        merged.select("listing_id", "seq", "id", F.explode(pairs).alias("p"))
        .where(~F.col("p.lv").eqNullSafe(F.col("p.pv")))
        .select(
            "listing_id",
            "seq",
            "id",
            F.col("p.field").alias("field"),
            F.col("p.lv").alias("listing_value"),
            F.col("p.pv").alias("page_value"),
        )
    )


# Record fields checked for gaps, with the expression reading each.
MISSING_FIELDS = [
    ("id", "id"),
    ("tracking_number", "tracking_number"),
    ("title", "title"),
    ("agency", "agency"),
    ("dates.received", "dates.received"),
    ("dates.posted", "dates.posted"),
    ("document_subtype", "document_subtype"),
    ("content", "content"),
    ("submitter.name", "submitter.name"),
    ("submitter.organization", "submitter.organization"),
    ("submitter.representative", "submitter.representative"),
    ("address.line1", "submitter.address.line1"),
    ("address.line2", "submitter.address.line2"),
    ("address.city", "submitter.address.city"),
    ("address.state", "submitter.address.state"),
    ("address.zip", "submitter.address.zip"),
    ("address.country", "submitter.address.country"),
]


def missing_fields_report(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Per listing and field: records, and how many hold null or ''."""
    full = harvest(spark, data_dir, base).full
    checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(path).isNull().alias("is_null"),
            F.coalesce(F.col(path) == "", F.lit(False)).alias("is_empty"),
        )
        for name, path in MISSING_FIELDS
    ]
    checks.append(
        F.struct(
            F.lit("attachments").alias("field"),
            F.col("attachments").isNull().alias("is_null"),
            F.coalesce(F.size("attachments") == 0, F.lit(False)).alias("is_empty"),
        )
    )
    flags = full.select("listing_id", F.explode(F.array(*checks)).alias("c"))
    return flags.groupBy("listing_id", F.col("c.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("c.is_null").cast("long").alias("nulls"),
        F.count_if("c.is_empty").cast("long").alias("empties"),
    )


def record_json_export(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Each merged record as one JSON object with explicit nulls and []."""
    return records_to_json(harvest(spark, data_dir, base).full)


__all__ = [
    "comment_attachments",
    "comment_bodies",
    "document_details",
    "download_links",
    "listing_detail_mismatch",
    "missing_fields_report",
    "record_json_export",
    "submitters",
    "tracking_numbers",
]
