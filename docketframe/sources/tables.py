"""Readers for the harvest's input tables, always with a declared schema.

A data directory holds one Parquet dataset per table (``{dir}/{name}.parquet``).
Declaring the schema skips inference and pins the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketframe import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def read_captures_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures as a stream of Parquet files under ``path`` (a folder the
    crawler keeps adding files to)."""
    reader = spark.readStream.schema(schemas.CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
