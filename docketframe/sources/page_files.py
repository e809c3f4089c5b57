"""Saved HTML pages: a folder with one file for each page, and a list that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe import schemas


def read_page_files(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """One row for each row of ``urls``, with the whole content of its file as ``html``.

    ``urls`` holds ``file``, a name within ``folder``, and any columns that describe the page;
    those stay and ``file`` goes. Content is UTF-8 and kept to the last character, line ends
    and outer white space included. ``html`` is null where the file does not exist or no
    name is given. Files that the list does not name are left out.
    """
    files = spark.read.text(folder, wholetext=True)
    # Spark gives names as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    pages = files.select(name.alias("file"), F.col("value").alias("html"))
    return urls.drop("html").join(pages, "file", "left").drop("file")


def as_captures(pages: DataFrame) -> DataFrame:
    """Pages in the layout of crawled captures, as the extraction jobs take them.

    Columns that ``pages`` lacks are null, except that each page is a first attempt. Without
    a ``listing_id`` a page is a comment page.
    """
    missing = {"attempt": F.lit(1)}
    columns = [
        (F.col(f.name) if f.name in pages.columns else missing.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in schemas.CAPTURES
    ]
    return pages.select(*columns)
