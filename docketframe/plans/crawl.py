"""Crawl-quality jobs over the capture log: copies, outcomes, latency, retries.

Copies of a redelivered capture share its capture_id and every value, so each
job counts a capture once. Only ``capture_status_summary`` and
``url_attempt_history`` look inside HTML, and they narrow each page to one
flag before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.plans import site
from docketframe.plans.harvest import MAX_ATTEMPTS, choose_attempt, usability_of
from docketframe.plans.pages import PAGE, capture_kind, with_doc
from docketframe.sources.tables import read_captures

DAY_SECONDS = 86_400


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture ids delivered more than once, with their copy counts."""
    caps = read_captures(spark, data_dir).select("capture_id", "url")
    return (
        caps.groupBy("capture_id")
        .agg(F.first("url").alias("url"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def capture_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per docket, page kind, status and outcome: distinct captures and urls."""
    caps = read_captures(spark, data_dir).select("capture_id", "docket_id", "url", "listing_id", "status", "html")
    outcome = (
        F.when(F.col("html").isNull(), F.lit("failed"))
        .when(site.has_main(PAGE), F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    per_capture = (
        with_doc(caps)
        .select("capture_id", "docket_id", "url", capture_kind().alias("kind"), "status", outcome.alias("outcome"))
        .dropDuplicates(["capture_id"])
    )
    return per_capture.groupBy("docket_id", "kind", "status", "outcome").agg(
        F.count(F.lit(1)).alias("captures"), F.count_distinct("url").alias("urls")
    )


def crawl_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per docket: captures, how many arrived over a day late, max and lower-median delay."""
    caps = read_captures(spark, data_dir).select("capture_id", "docket_id", "fetched_at", "ingested_at")
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    once = caps.dropDuplicates(["capture_id"]).select("docket_id", delay.alias("delay"))
    return once.groupBy("docket_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("delay") > DAY_SECONDS).cast("long").alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long").alias("p50_delay_s"),
    )


def url_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail URL: captures, attempts, fetch bounds, usable captures, the
    chosen attempt and whether success came only beyond the retry budget."""
    usable = usability_of(read_captures(spark, data_dir))
    stats = usable.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.max("attempt").alias("max_attempt"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_if("usable").cast("long").alias("usable"),
        F.count_if(F.col("usable") & (F.col("attempt") <= MAX_ATTEMPTS)).alias("_in_budget"),
        F.min(F.when(F.col("usable") & (F.col("attempt") <= MAX_ATTEMPTS), F.struct("attempt", "fetched_at", "capture_id"))).alias("_best"),
    )
    return stats.select(
        "url",
        "captures",
        "max_attempt",
        "first_fetched",
        "last_fetched",
        "usable",
        F.col("_best.attempt").alias("chosen_attempt"),
        ((F.col("usable") > 0) & (F.col("_in_budget") == 0)).alias("over_budget"),
    )


__all__ = [
    "capture_status_summary",
    "choose_attempt",
    "crawl_latency",
    "duplicate_captures",
    "url_attempt_history",
]
