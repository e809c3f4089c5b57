"""Versions of comment pages over their recrawls, so that later edits and redactions show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.plans.harvest import detail_fields_of, record_columns
from docketframe.schemas import RECORD_FIELDS
from docketframe.sources.tables import read_captures

ORDER = ["fetched_at", "capture_id"]


def runs_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows (by fetch time within ``keys``) that hold the same record into one,
    which starts with the first of them and adds up their ``captures``."""
    in_order = Window.partitionBy(*keys).orderBy(*ORDER)
    changed = ~F.col("record").eqNullSafe(F.lag("record").over(in_order))
    numbered = rows.withColumn("changed", changed.cast("long")).withColumn("run", F.sum("changed").over(in_order))
    first = F.min_by(F.struct(*ORDER, "record"), F.struct(*ORDER)).alias("first")
    return numbered.groupBy(*keys, "run").agg(first, F.sum("captures").alias("captures")).select(*keys, "first.*", "captures")


def versions_of(captures: DataFrame) -> DataFrame:
    """One row per version of each comment page.

    A version starts where the extracted record differs from the capture before; null, '' and
    [] differ. Runs are joined within each day first, so a page fetched very many times
    comes to its last step as one row for each day and each change.
    """
    record = F.struct(*record_columns(F.col("title"), F.col("agency"), F.col("posted_date"))).alias("record")
    records = detail_fields_of(captures).select("url", *ORDER, record)
    daily = records.withColumn("day", F.to_date("fetched_at")).withColumn("captures", F.lit(1).cast("long"))
    runs = runs_of(runs_of(daily, ["url", "day"]).drop("day"), ["url"])
    in_order = Window.partitionBy("url").orderBy(*ORDER)
    before = runs.select(
        "url",
        F.row_number().over(in_order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        "captures",
        "record",
        F.lag("record").over(in_order).alias("before"),
    )
    differing = [F.when(~F.col(f"record.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in RECORD_FIELDS]
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    return before.select("url", "version", "valid_from", "valid_to", "captures", changed.alias("changed"), "record.*")


def comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each comment page, what changed and how long it stood."""
    return versions_of(read_captures(spark, data_dir))
