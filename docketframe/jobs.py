"""Batch jobs that write the harvest's outputs.

Each job reads the input tables of a data folder with declared schemas,
builds its DataFrames with the plans in ``docketframe.plans`` and writes them:

* ``run_listing``: listing rows as JSON Lines (overwriting) with the rejected
  cards as a side table next to them; in strict mode nothing is written and
  the job fails when any card is rejected.
* ``run_harvest``: merged nested records as JSON Lines partitioned by listing,
  keeping null fields and empty arrays, with the unmatched listing rows
  (``failed_details``) and the per-listing counts (``harvest_counts``) beside.
* ``run_standalone``: one JSON object per usable detail capture, explicit nulls.
* ``run_archive``: the page archive as Parquet, overwriting.
* ``update_comments``: upsert the comments of one folder of captures into the
  comment table that reports read; applying a batch twice changes nothing.

Every folder a job writes is named by the caller; the jobs delete nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docketframe.plans import export
from docketframe.plans.comments import merge_into_comment_table
from docketframe.plans.harvest import SITE_BASE, Harvest, detail_fields_of, standalone_of
from docketframe.plans.listing import ListingBuild, RejectedCards
from docketframe.schemas import RECORD, RECORD_FIELDS
from docketframe.sources.sinks import write_json_lines, write_parquet
from docketframe.sources.tables import read_captures


def run_listing(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> dict[str, str]:
    """Write ``listing`` (JSON Lines) and ``card_rejects`` under ``out_dir``."""
    build = ListingBuild(read_captures(spark, data_dir))
    rejects = build.rejects
    if strict and not rejects.isEmpty():
        raise RejectedCards("listing cards failed validation; nothing was written")
    paths = {"listing": f"{out_dir}/listing", "card_rejects": f"{out_dir}/card_rejects"}
    write_json_lines(build.accepted, paths["listing"])
    write_json_lines(rejects, paths["card_rejects"])
    return paths


def run_harvest(spark: SparkSession, data_dir: str, out_dir: str, base: str = SITE_BASE) -> dict[str, str]:
    """Write ``comments`` (JSON Lines by listing), ``failed_details`` and
    ``harvest_counts`` under ``out_dir``."""
    h = Harvest(read_captures(spark, data_dir), base)
    paths = {
        "comments": f"{out_dir}/comments",
        "failed_details": f"{out_dir}/failed_details",
        "harvest_counts": f"{out_dir}/harvest_counts",
    }
    export.write_records(h.full, paths["comments"])
    write_json_lines(h.failed, paths["failed_details"])
    write_json_lines(h.counts, paths["harvest_counts"])
    return paths


def run_standalone(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write one JSON object per usable detail capture, with explicit nulls."""
    write_json_lines(standalone_of(detail_fields_of(read_captures(spark, data_dir))), out_path)
    return out_path


def run_archive(spark: SparkSession, data_dir: str, out_path: str) -> str:
    export.write_archive(read_captures(spark, data_dir), out_path)
    return out_path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records written by ``run_harvest`` back with the record schema."""
    schema = T.StructType([*RECORD.fields, T.StructField("seq", T.LongType()), T.StructField("listing_id", T.StringType())])
    return spark.read.schema(schema).json(path).select("listing_id", "seq", *RECORD_FIELDS)


def update_comments(spark: SparkSession, data_dir: str, batch_dir: str, base: str = SITE_BASE) -> None:
    """Harvest the captures of ``batch_dir`` into the ``comments`` table of ``data_dir``."""
    merge_into_comment_table(spark, data_dir, Harvest(read_captures(spark, batch_dir), base).comment_set)
