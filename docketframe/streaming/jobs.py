"""Structured Streaming jobs over captures as the crawler delivers them.

Each job reads a folder of capture files as a stream with a declared schema,
keeps its progress and state in a checkpoint folder, and appends to an
output folder, so a stopped job resumes where it left off. Runs use
``trigger(availableNow=True)``: process everything present, then stop.

Delivery is at least once and out of order: copies of a capture repeat its
capture_id, and a capture can arrive days after it was fetched. No capture is too
late for these jobs: capture ids and what is known of each URL stay in the
checkpoint's state for good. That state lies in RocksDB, on disk, and a batch looks
up only its own keys, so neither memory nor the time for a batch grows with the
captures seen before.

Each micro-batch is written with ``foreachBatch`` into its own ``batch_id=N``
folder, overwriting: a batch replayed after a failure starts from the same state and
rewrites the same folder, so output is exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docketframe import schemas
from docketframe.plans import site
from docketframe.plans.harvest import MAX_ATTEMPTS, SITE_BASE, ATTEMPT_ORDER, record_columns
from docketframe.plans.pages import PAGE
from docketframe.functions.text import absolute_url
from docketframe.operators.shred import shred_once
from docketframe.sources.tables import read_captures_stream

WINDOW = "1 hour"
DAY = "1 day"
LATE = "24 hours"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECORD_OUTPUT = ["listing_id", "seq", *schemas.RECORD_FIELDS]


def _run(spark: SparkSession, writer, checkpoint_dir: str) -> StreamingQuery:
    """Run over all that is there, with the state on disk; the session keeps its own settings."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    return query


def _unseen(batch: DataFrame, path: str, batch_id: int, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier batch under ``path`` holds.

    Every batch writes its folder, so only the first finds none; any read error
    fails the batch instead of passing for an empty table. Folders of this and
    later batches are left out, so a replayed batch gives the same rows.
    """
    if batch_id == 0:
        return batch
    written = batch.sparkSession.read.schema(batch.select(key).schema).parquet(path)
    earlier = written.where(F.col("batch_id") < batch_id).select(F.col(key).alias("_seen"))
    return batch.join(earlier, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# -- clean capture table -------------------------------------------------------------
def dedup_captures(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append each distinct capture once to ``output_dir`` (Parquet), however late it arrives."""
    fresh = read_captures_stream(spark, source_dir, files_per_batch).dropDuplicates(["capture_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output_dir, batch_id)

    return _run(spark, fresh.writeStream.foreachBatch(write), checkpoint_dir)


def read_clean_captures(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CAPTURES).parquet(output_dir).select(*schemas.CAPTURES.names)


# -- crawl monitor -----------------------------------------------------------------
def capture_rates(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Per micro-batch, append per (docket, hour window, url) counts of new
    distinct captures and failures; ``read_capture_rates`` rolls them up."""
    captures = read_captures_stream(spark, source_dir, files_per_batch).select(
        "capture_id", "docket_id", "url", F.window("fetched_at", WINDOW).start.alias("window_start"), F.col("html").isNull().alias("failed")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("docket_id", "window_start", "url").agg(
            F.count(F.lit(1)).alias("captures"), F.count_if("failed").alias("failed")
        )
        _write_batch(partial, output_dir, batch_id)

    return _run(spark, captures.dropDuplicates(["capture_id"]).writeStream.foreachBatch(write), checkpoint_dir)


def read_capture_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    partial = spark.read.parquet(output_dir)
    return partial.groupBy("docket_id", "window_start").agg(
        F.sum("captures").cast("long").alias("captures"),
        F.sum("failed").cast("long").alias("failed"),
        F.count_distinct("url").alias("urls"),
    )


# -- retry-budget alerts -----------------------------------------------------------
def _usable_flags(captures: DataFrame) -> DataFrame:
    """Detail captures within the retry budget, each with a ``usable`` flag in place of its page."""
    details = captures.where(F.col("listing_id").isNull() & (F.col("attempt") <= MAX_ATTEMPTS))
    parsed = details.withColumn("doc", shred_once("html")).drop("html")
    return parsed.withColumn("usable", F.coalesce(site.has_main(PAGE), F.lit(False))).drop("doc")


def retry_alerts(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append a row for each URL whose attempts have all arrived, whenever something about it changes.

    What has arrived for each URL is the query's state. ``read_exhausted_urls`` takes each
    URL's last row, which says whether a usable capture came after all."""
    captures = _usable_flags(read_captures_stream(spark, source_dir, files_per_batch))
    known = captures.groupBy("url").agg(
        F.min("docket_id").alias("docket_id"),
        F.size(F.collect_set("capture_id")).cast("long").alias("attempts"),
        F.collect_set("attempt").alias("seen"),
        F.bool_or("usable").alias("usable"),
    )
    every_attempt = F.array(*[F.lit(a) for a in range(1, MAX_ATTEMPTS + 1)])
    exhausted = known.where(F.size(F.array_except(every_attempt, "seen")) == 0).drop("seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output_dir, batch_id)

    return _run(spark, exhausted.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)


def read_exhausted_urls(spark: SparkSession, output_dir: str) -> DataFrame:
    """URLs whose attempts 1, 2 and 3 have all arrived with none usable, and
    that have no usable capture within the budget at all."""
    rows = spark.read.parquet(output_dir)
    last = rows.groupBy("url").agg(F.max_by(F.struct("docket_id", "attempts", "usable"), "batch_id").alias("last"))
    return last.where("not last.usable").select("url", "last.docket_id", "last.attempts")


# -- docket activity ---------------------------------------------------------------
CHOICE = "attempt int, fetched long, capture_id long, docket_id string, day timestamp, late boolean"


def _changed_choice(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts to add when a URL's chosen capture changes: one for the new choice, minus one for the old."""
    old = state.get if state.exists else None
    best = old
    for batch in batches:
        first = batch.sort_values(["attempt", "fetched", "capture_id"]).iloc[0]
        new = (int(first.attempt), int(first.fetched), int(first.capture_id), first.docket_id, first.day, bool(first.late))
        best = new if best is None else min(best, new, key=lambda choice: choice[:3])
    if best is not None and (old is None or best[:3] != old[:3]):
        state.update(best)
        changes = [(choice[3], choice[4], sign, sign * choice[5]) for choice, sign in ((old, -1), (best, 1)) if choice]
        yield pd.DataFrame(changes, columns=["docket_id", "window_start", "comments", "late"])


def docket_activity(
    spark: SparkSession, source_dir: str, listed: DataFrame, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Count comments per docket and day of capture, each URL at the capture that the harvest would choose.

    ``listed`` holds the ``url`` of each listed comment page. The state keeps one choice for
    each URL. When a capture that arrives late replaces it, the comment is taken from the old
    day and counted on the new one. ``read_docket_activity`` adds up these changes."""
    captures = _usable_flags(read_captures_stream(spark, source_dir, files_per_batch)).where("usable")
    late = F.col("ingested_at") > F.col("fetched_at") + F.expr(f"INTERVAL {LATE}")
    choices = captures.join(listed.select("url").distinct(), "url", "left_semi").select(
        "url",
        "attempt",
        F.unix_micros("fetched_at").alias("fetched"),
        "capture_id",
        "docket_id",
        F.window("fetched_at", DAY).start.alias("day"),
        late.alias("late"),
    )
    changes = choices.groupBy("url").applyInPandasWithState(
        _changed_choice,
        "docket_id string, window_start timestamp, comments long, late long",
        CHOICE,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_summed(batch), output_dir, batch_id)

    return _run(spark, changes.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("docket_id", "window_start").agg(F.sum("comments").alias("comments"), F.sum("late").alias("late"))


def read_docket_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Comments per docket and day, and how many of them arrived over a day after their capture."""
    return _summed(spark.read.parquet(output_dir).drop("batch_id")).where("comments > 0")


# -- incremental harvest -------------------------------------------------------------
def incremental_harvest(
    spark: SparkSession,
    source_dir: str,
    listing: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    base: str = SITE_BASE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append one merged record per accepted listing row as soon as its detail
    URL has a usable capture within the retry budget.

    ``listing`` is the static table of accepted listing rows. Each micro-batch
    narrows its new usable captures to records, keeps the best attempt per URL
    within the batch, drops URLs already emitted by earlier batches, joins the
    rest to the listing and writes them to the batch's own folder.
    """
    stream = read_captures_stream(spark, source_dir, files_per_batch)
    details = stream.where(
        F.col("listing_id").isNull() & F.col("html").isNotNull() & (F.col("attempt") <= MAX_ATTEMPTS)
    ).select("capture_id", "url", "attempt", "fetched_at", shred_once("html").alias("doc"))
    usable = site.with_detail_fields(details.withColumn("_usable", site.has_main(PAGE))).where("_usable").drop("_usable")
    rows = listing.select(
        "listing_id",
        "seq",
        absolute_url(base, "url").alias("url"),
        F.col("title").alias("l_title"),
        F.col("agency").alias("l_agency"),
        F.col("posted_date").alias("l_posted"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        payload = [c for c in batch.columns if c != "url"]
        best = batch.groupBy("url").agg(F.min_by(F.struct(*payload), F.struct(*ATTEMPT_ORDER)).alias("c")).select(
            "url", "c.*"
        )
        best = _unseen(best, f"{output_dir}/urls", batch_id, "url")
        _write_batch(best.select("url"), f"{output_dir}/urls", batch_id)
        joined = rows.join(best, "url").select(
            "listing_id", "seq", *record_columns(F.col("l_title"), F.col("l_agency"), F.col("l_posted"))
        )
        _write_batch(joined, f"{output_dir}/records", batch_id)

    return _run(spark, usable.writeStream.foreachBatch(write), checkpoint_dir)


def read_harvest(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/records").select(*RECORD_OUTPUT)
