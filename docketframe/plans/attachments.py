"""The catalogue of documents attached to comments: what was fetched, and where it is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.operators.skew import spread_join
from docketframe.plans.comments import comment_table
from docketframe.sources.tables import read_table

#: Characters of a file's own name that its path keeps, from the end.
NAME_CHARACTERS = 80


def store_path() -> Column:
    """Where a comment's file belongs: docket, comment, then a hash of the URL and the file's own name.

    The hash tells files of one name apart, and the same URL gives the same path again."""
    name = F.regexp_replace(F.regexp_extract("url", r"([^/?#]*)(?:[?#].*)?$", 1), "[^A-Za-z0-9._-]", "_")
    return F.concat_ws("/", "docket_id", "id", F.concat_ws("-", F.sha2("url", 256), F.right(name, F.lit(NAME_CHARACTERS))))


def catalog_of(comments: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each comment and attached URL, with the state of its file.

    A file is ``fetched`` when any fetch has a content type, ``failed`` when none has, and
    ``missing`` without a fetch. Of several good fetches the latest counts, ties to the
    largest ``file_id``. Empty links are left out; a URL linked twice keeps its first title.
    """
    linked = comments.select("id", "docket_id", F.posexplode("attachments").alias("pos", "file")).where("file.url != ''")
    linked = linked.groupBy("id", "docket_id", F.col("file.url").alias("url")).agg(F.min_by("file.title", "pos").alias("title"))
    good = F.when(F.col("content_type").isNotNull(), F.struct("fetched_at", "file_id", "content_type", "byte_size"))
    fetches = files.groupBy(F.col("file_url").alias("url")).agg(F.max(good).alias("file"), F.lit(True).alias("tried"))
    state = F.when(F.col("file").isNotNull(), "fetched").when(F.col("tried"), "failed").otherwise("missing")
    return spread_join(linked, fetches, ["url"], ["id"], "left").select(
        "id", "url", "docket_id", "title", state.alias("state"), "file.file_id", "file.content_type", "file.byte_size", store_path().alias("path")
    )


def attachment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document attached to a comment: its place in the store and whether it was fetched."""
    return catalog_of(comment_table(spark, data_dir), read_table(spark, data_dir, "attachment_files"))
