"""What a stopped crawl still has to fetch: listing pages, comment pages and attached files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import id_from_url
from docketframe.plans.attachments import catalog_of
from docketframe.plans.harvest import MAX_ATTEMPTS, SITE_BASE, Harvest
from docketframe.plans.listing import ListingBuild
from docketframe.plans.register import listed_ids
from docketframe.session import materialize
from docketframe.sources.tables import read_captures, read_table


def _queued(kind: str, wanted: DataFrame, page_no: str = "cast(null as int)") -> DataFrame:
    return wanted.selectExpr(f"'{kind}' AS kind", "target", f"{page_no} AS page_no", "coalesce(tries, 0L) AS tries")


def next_listing_pages(build: ListingBuild) -> DataFrame:
    """Per listing that paging has not finished, the page to fetch next: page 1 where none can
    be read, else the one after the last, if that has a next-page button and cards are missing."""
    reached = build.reachable.groupBy("listing_id").agg(
        F.max(F.struct("page_no", "has_next")).alias("last"), F.sum("n_cards").alias("cards")
    )
    listings = build.totals.select("listing_id", "total").join(reached, "listing_id", "left")
    wanted = listings.where("last IS NULL OR (last.has_next AND cards < total)").selectExpr(
        "listing_id", "coalesce(last.page_no, 0) + 1 AS page_no"
    )
    tries = build.captures.groupBy("listing_id", "page_no").agg(F.count_distinct("capture_id").alias("tries"))
    return _queued("listing", wanted.join(tries, ["listing_id", "page_no"], "left").withColumnRenamed("listing_id", "target"), "page_no")


def next_details(harvest: Harvest, base: str, budget: int) -> DataFrame:
    """Comment pages of listed ids without a usable capture, unless their attempts are used up."""
    done = harvest.first_good.select(id_from_url("url").alias("id"))
    missing = listed_ids(harvest.captures).where("id != ''").join(done, "id", "left_anti")
    tries = harvest.captures.groupBy(F.col("url").alias("target")).agg(
        F.count_distinct("capture_id").alias("tries"), F.max("attempt").alias("attempt")
    )
    wanted = missing.select(F.concat(F.lit(f"{base}/comment/"), "id").alias("target")).join(tries, "target", "left")
    return _queued("detail", wanted.where(F.coalesce("attempt", F.lit(0)) < budget))


def next_attachments(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Attached files that no fetch has brought in yet."""
    wanted = catalog.where("state != 'fetched'").select(F.col("url").alias("target")).distinct()
    tries = files.groupBy(F.col("file_url").alias("target")).agg(F.count_distinct("file_id").alias("tries"))
    return _queued("attachment", wanted.join(tries, "target", "left"))


def queue_of(captures: DataFrame, files: DataFrame, base: str = SITE_BASE, budget: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per page or file still needed; ``tries`` counts its fetches so far."""
    harvest = Harvest(captures, base)
    catalog = catalog_of(materialize(harvest.comment_set), files)
    queue = next_listing_pages(harvest.listing).unionByName(next_details(harvest, base, budget))
    return queue.unionByName(next_attachments(catalog, files))


def fetch_queue(spark: SparkSession, data_dir: str, base: str = SITE_BASE, budget: int = MAX_ATTEMPTS) -> DataFrame:
    """What the crawler has to fetch next to complete the harvest."""
    return queue_of(read_captures(spark, data_dir), read_table(spark, data_dir, "attachment_files"), base, budget)
