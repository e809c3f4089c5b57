"""The comment table and the per-docket reports built on it.

The comment table holds one row per comment id: among merged harvest rows
with that id, the one whose chosen capture was fetched last (ties: smallest
listing_id, then seq). A comment's docket is the docket of that capture.
Reports aggregate it with partial (map-side) aggregation; per-docket top-k
lists use a row-number filter that Spark turns into a group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.functions.text import normalise_name, parse_display_date, strip_text
from docketframe.plans.harvest import SITE_BASE, harvest
from docketframe.schemas import RECORD_FIELDS
from docketframe.session import materialize
from docketframe.sources.tables import has_table, read_table, table_path

TABLE_COLUMNS = ["listing_id", "seq", *RECORD_FIELDS, "fetched_at"]


def comment_table(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """The comment table: record, listing position, chosen capture and docket.

    A data folder that holds a ``comments`` table (see ``merge_into_comment_table``) is read
    from there, without parsing a page. Otherwise the table is harvested from the captures and,
    as every report below reads it in several branches, written once to the work folder."""
    if has_table(spark, data_dir, "comments"):
        return spark.read.parquet(table_path(data_dir, "comments")).drop("bucket")
    return materialize(harvest(spark, data_dir, base).comment_set)


def merge_into_comment_table(spark: SparkSession, data_dir: str, batch: DataFrame, buckets: int = 256) -> None:
    """Upsert ``batch``, rows as ``comment_table`` gives them, into the ``comments`` table of
    ``data_dir``, which the first batch creates.

    Rows lie in folders by a hash of their id, and only folders that the batch touches are
    rewritten. ``buckets`` must stay the same for a table. The merged rows are complete in the
    work folder before any folder is replaced; one writer at a time.
    """
    path = table_path(data_dir, "comments")
    batch = batch.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    old = batch.limit(0)
    if has_table(spark, data_dir, "comments"):
        touched = [row.bucket for row in batch.select("bucket").distinct().collect()]
        old = spark.read.schema(batch.schema).parquet(path).where(F.col("bucket").isin(touched))
    merged = materialize(merge_comment_batch(old, batch), "comments")
    writer = merged.repartition("bucket").write.partitionBy("bucket").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def merge_comment_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of comment rows into the target by id: the row whose
    capture was fetched later wins (ties: smallest listing_id, then seq).
    Applying the same batch twice gives the same table."""
    both = target.unionByName(batch)
    order = F.struct(-F.unix_micros("fetched_at"), F.col("listing_id"), F.col("seq"))
    best = both.groupBy("id").agg(F.min_by(F.struct(*both.columns), order).alias("r"))
    return best.select("r.*")


def comment_table_merge(spark: SparkSession, data_dir: str, base: str = SITE_BASE) -> DataFrame:
    """The maintained comment table keyed by id (one row per comment)."""
    return comment_table(spark, data_dir, base).select(*TABLE_COLUMNS)


def _ranked(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def comments_per_docket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per docket: comments, anonymous, with organization, with attachments, attachments."""
    c = comment_table(spark, data_dir)
    stats = c.groupBy("docket_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("submitter.name").isNull()).alias("anonymous"),
        F.count_if(F.col("submitter.organization").isNotNull()).alias("organizations"),
        F.count_if(F.size("attachments") > 0).alias("with_attachments"),
        F.sum(F.size("attachments")).alias("attachments"),
    )
    dockets = read_table(spark, data_dir, "dockets").select("docket_id", "agency_code")
    counts = ["comments", "anonymous", "organizations", "with_attachments", "attachments"]
    return dockets.join(stats, "docket_id", "left").select(
        "docket_id", "agency_code", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts]
    )


def top_dockets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k dockets with the most comments, with their rule titles."""
    counts = comment_table(spark, data_dir).groupBy("docket_id").agg(F.count(F.lit(1)).alias("comments"))
    top = counts.orderBy(F.desc("comments"), "docket_id").limit(k)
    dockets = read_table(spark, data_dir, "dockets").select("docket_id", "rule_title")
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("comments"), "docket_id")).cast("int")
    )
    return ranked.join(dockets, "docket_id", "left").select("rank", "docket_id", "rule_title", "comments")


def daily_posted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per docket and posted day, with the running total."""
    c = comment_table(spark, data_dir).select("docket_id", parse_display_date("dates.posted").alias("posted_day"))
    daily = c.groupBy("docket_id", "posted_day").agg(F.count(F.lit(1)).alias("comments"))
    w = Window.partitionBy("docket_id").orderBy("posted_day").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.when(F.col("posted_day").isNotNull(), F.col("comments")).otherwise(0)).over(w)
    return daily.select(
        "docket_id",
        "posted_day",
        "comments",
        F.when(F.col("posted_day").isNull(), F.col("comments")).otherwise(running).cast("long").alias("cumulative"),
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86_400)).cast("int"))


def late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments received after their docket's comment period closed."""
    c = comment_table(spark, data_dir).select(
        "id", "docket_id", parse_display_date("dates.received").alias("received_day")
    )
    dockets = read_table(spark, data_dir, "dockets").select("docket_id", utc_date("comment_close").alias("close_day"))
    return (
        c.join(dockets, "docket_id")
        .where(F.col("received_day") > F.col("close_day"))
        .select("id", "docket_id", "received_day", "close_day", F.datediff("received_day", "close_day").alias("days_late"))
    )


def top_organizations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per docket, the k organizations that filed the most comments."""
    c = comment_table(spark, data_dir).select("docket_id", F.col("submitter.organization").alias("organization"))
    counts = c.where(F.col("organization").isNotNull()).groupBy("docket_id", "organization").agg(
        F.count(F.lit(1)).alias("comments")
    )
    ranked = _ranked(counts, ["docket_id"], [F.desc("comments"), F.asc("organization")], k)
    return ranked.select("docket_id", F.col("rank").cast("int"), "organization", "comments")


def submitter_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment counts by submitter country and state, with the docket share."""
    c = comment_table(spark, data_dir).select(
        "docket_id", F.col("submitter.address.country").alias("country"), F.col("submitter.address.state").alias("state")
    )
    groups = c.groupBy("docket_id", "country", "state").agg(F.count(F.lit(1)).alias("comments"))
    totals = groups.groupBy("docket_id").agg(F.sum("comments").alias("_total"))
    return groups.join(totals, "docket_id").select(
        "docket_id", "country", "state", "comments", (F.col("comments") / F.col("_total")).alias("share")
    )


def repeat_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitters (normalised name and ZIP prefix) seen on two or more dockets."""
    c = comment_table(spark, data_dir)
    keyed = c.where(F.col("submitter.name").isNotNull()).select(
        "docket_id",
        normalise_name("submitter.name").alias("name_key"),
        F.substring("submitter.address.zip", 1, 5).alias("zip5"),
    )
    return (
        keyed.groupBy("name_key", "zip5")
        .agg(F.count_distinct("docket_id").alias("dockets"), F.count(F.lit(1)).alias("comments"))
        .where(F.col("dockets") >= 2)
    )


def agency_closure(agencies: DataFrame) -> DataFrame:
    """(agency_code, ancestor_code, distance) for every agency and each of its
    ancestors, itself included at distance 0, following parent_code links.

    The link table is narrow and one level is added per pass, so the loop runs
    as many passes as the hierarchy is deep; a cycle ends where it would repeat
    an ancestor.
    """
    links = agencies.select("agency_code", "parent_code")
    closure = links.select("agency_code", F.col("agency_code").alias("ancestor_code"), F.lit(0).alias("distance"))
    frontier = links.where(F.col("parent_code").isNotNull()).select(
        "agency_code", F.col("parent_code").alias("ancestor_code"), F.lit(1).alias("distance")
    )
    while not frontier.isEmpty():
        closure = materialize(closure.unionByName(frontier), "closure")
        further = (
            frontier.join(links.withColumnRenamed("agency_code", "ancestor_code"), "ancestor_code")
            .where(F.col("parent_code").isNotNull())
            .select("agency_code", F.col("parent_code").alias("ancestor_code"), (F.col("distance") + 1).alias("distance"))
        )
        frontier = materialize(further.join(closure, ["agency_code", "ancestor_code"], "left_anti"), "frontier")
    return closure


def agency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: comments on its own dockets, and on those of all its sub-agencies."""
    agencies = read_table(spark, data_dir, "agencies")
    dockets = read_table(spark, data_dir, "dockets").select("docket_id", "agency_code")
    direct = (
        comment_table(spark, data_dir)
        .select("docket_id")
        .join(dockets, "docket_id")
        .groupBy("agency_code")
        .agg(F.count(F.lit(1)).alias("direct"))
    )
    closure = agency_closure(agencies)
    depth = closure.groupBy("agency_code").agg(F.max("distance").cast("int").alias("depth"))
    total = (
        closure.join(direct, "agency_code")
        .groupBy(F.col("ancestor_code").alias("agency_code"))
        .agg(F.sum("direct").alias("total"))
    )
    return (
        agencies.select("agency_code", "department")
        .join(depth, "agency_code", "left")
        .join(direct, "agency_code", "left")
        .join(total, "agency_code", "left")
        .select(
            "agency_code",
            "department",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        )
    )


def _file_flags(files: DataFrame) -> DataFrame:
    """Per file_url: whether any fetch succeeded and whether any has readable text."""
    ok = F.col("content_type").isNotNull()
    readable = ok & F.col("text").isNotNull() & (F.length(strip_text("text")) > 0)
    return files.groupBy("file_url").agg(F.bool_or(ok).alias("fetched"), F.bool_or(readable).alias("with_text"))


def attachment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per docket: attachments, linked ones, fetched ones and ones with text."""
    atts = comment_table(spark, data_dir).select("docket_id", F.explode_outer("attachments").alias("a"))
    flags = _file_flags(read_table(spark, data_dir, "attachment_files"))
    joined = atts.join(flags, F.col("a.url") == F.col("file_url"), "left")
    linked = F.col("a").isNotNull() & (F.col("a.url") != "")
    return joined.groupBy("docket_id").agg(
        F.count("a").alias("attachments"),
        F.count_if(linked).cast("long").alias("linked"),
        F.count_if(linked & F.coalesce("fetched", F.lit(False))).cast("long").alias("fetched"),
        F.count_if(linked & F.coalesce("fetched", F.lit(False)) & F.coalesce("with_text", F.lit(False)))
        .cast("long")
        .alias("with_text"),
    )


def latest_text_per_url(files: DataFrame) -> DataFrame:
    """Per file_url, the text of the latest fetch that has text (ties: smallest file_id)."""
    with_text = files.where(F.col("text").isNotNull())
    return with_text.groupBy("file_url").agg(
        F.min_by("text", F.struct(-F.unix_micros("fetched_at"), F.col("file_id"))).alias("text")
    )


def comment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full text per comment: body, then each fetched attachment text."""
    c = comment_table(spark, data_dir).select("id", "docket_id", "content", "attachments")
    texts = latest_text_per_url(read_table(spark, data_dir, "attachment_files"))
    atts = c.select("id", F.posexplode("attachments").alias("pos", "a")).where(F.col("a.url") != "")
    found = atts.join(texts, F.col("a.url") == F.col("file_url")).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("parts")
    )
    appended = F.coalesce(
        F.array_join(F.transform("parts", lambda p: F.concat(F.lit("\n\n"), p["text"])), ""), F.lit("")
    )
    return c.join(found, "id", "left").select(
        "id",
        "docket_id",
        F.coalesce(F.size("parts"), F.lit(0)).cast("int").alias("files"),
        F.concat(F.coalesce("content", F.lit("")), appended).alias("full_text"),
    )


def latest_attachment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per attachment URL (latest fetch, ties: largest file_id)."""
    files = read_table(spark, data_dir, "attachment_files")
    best = files.groupBy("file_url").agg(
        F.max_by(F.struct(*files.columns), F.struct("fetched_at", "file_id")).alias("r"), F.count(F.lit(1)).alias("fetches")
    )
    rest = [c for c in files.columns if c != "file_url"]
    return best.select("file_url", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("fetches").cast("long"))
