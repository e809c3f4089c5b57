"""The comment register: one flat, typed row for each captured comment.

Labels are read exactly, so that an organization called "City of Alder" is not taken for
the city. Listings say only whether a comment is listed; a comment that no listing leads
to is in the register too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import id_from_url, parse_display_date
from docketframe.plans.harvest import MAX_ATTEMPTS, choose_attempt, detail_fields_of
from docketframe.plans.listing import listing_pages_of
from docketframe.sources.tables import read_captures

SUBMITTER = ("name", "organization", "representative")
ADDRESS = ("line1", "line2", "city", "state", "zip", "country")


def listed_ids(captures: DataFrame) -> DataFrame:
    """Each id that a card on any listing page shows, once."""
    cards = listing_pages_of(captures, exact_labels=True).select(F.explode("cards.id").alias("id"))
    return cards.where("id is not null").distinct()


def register_of(captures: DataFrame) -> DataFrame:
    """The register over one captures table: each URL's earliest usable attempt within the retry budget."""
    fields = detail_fields_of(captures, MAX_ATTEMPTS, exact_labels=True)
    chosen = choose_attempt(fields, [c for c in fields.columns if c != "url"]).withColumn("id", id_from_url("url"))
    listed = listed_ids(captures).withColumn("listed", F.lit(True))
    return chosen.join(listed, "id", "left").select(
        "url",
        "id",
        "docket_id",
        "title",
        "agency",
        "tracking_number",
        "document_subtype",
        parse_display_date("received_date").alias("received_day"),
        parse_display_date("posted_date").alias("posted_day"),
        *[f"submitter.{name}" for name in SUBMITTER],
        *[f"submitter.address.{name}" for name in ADDRESS],
        "content",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


def comment_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All captured comments as flat, typed rows."""
    return register_of(read_captures(spark, data_dir))
