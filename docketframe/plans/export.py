"""Record serialisation and the page archive.

Records are written as JSON Lines, partitioned by listing, with null fields
kept: null, '' and [] stay distinct after a round trip, and both Spark and a
plain JSON reader parse each line. The page archive is Parquet, which stores
HTML character for character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.schemas import CAPTURES, RECORD, RECORD_FIELDS
from docketframe.session import new_work_dir
from docketframe.sources.sinks import write_json_lines, write_parquet
from docketframe.sources.tables import read_captures

JSON_OPTIONS = {"ignoreNullFields": "false"}


def records_to_json(records: DataFrame) -> DataFrame:
    """listing_id, seq and the record as JSON text in field order."""
    return records.select("listing_id", "seq", F.to_json(F.struct(*RECORD_FIELDS), JSON_OPTIONS).alias("json"))


def json_to_records(rows: DataFrame) -> DataFrame:
    """Parse JSON text back into record columns."""
    return rows.select("listing_id", "seq", F.from_json("json", RECORD).alias("r")).select("listing_id", "seq", "r.*")


def write_records(records: DataFrame, path: str) -> None:
    """Write merged records as JSON Lines partitioned by listing (overwrite)."""
    write_json_lines(records, path, partition_by=["listing_id"])


def write_listing(rows: DataFrame, path: str) -> None:
    write_json_lines(rows, path)


def archive_of(captures: DataFrame) -> DataFrame:
    """Every distinct non-empty page (whitespace-only pages stay)."""
    kept = captures.where(F.col("html").isNotNull() & (F.length("html") > 0))
    return kept.select("capture_id", "url", "fetched_at", "html").dropDuplicates(["capture_id"])


def write_archive(captures: DataFrame, path: str) -> None:
    write_parquet(archive_of(captures), path)


def snapshot_archive(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Archive every non-empty captured page as raw HTML (replacing the
    previous archive at ``archive_path``, by default a fresh folder in the
    shared work folder) and return the archive as read back."""
    archive_path = archive_path or new_work_dir(spark, "snapshot_archive")
    write_archive(read_captures(spark, data_dir), archive_path)
    schema = CAPTURES.__class__([CAPTURES[c] for c in ("capture_id", "url", "fetched_at", "html")])
    return spark.read.schema(schema).parquet(archive_path)
