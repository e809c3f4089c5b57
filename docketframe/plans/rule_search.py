"""Keyword search over the proposed rules through a stored word index.

``write_index`` splits the current rule text into passages once. It keeps them apart from
the postings: one narrow row for each word of a passage, sorted by word. A search reads
the postings of its own words only, and then the passages in the buckets of its hits.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import tokens
from docketframe.plans.sections import current_sections_of, passage_chunks_of
from docketframe.session import new_work_dir
from docketframe.sources.tables import read_table

PASSAGE = ["section_id", "para_no"]
BUCKETS = 32


def bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("section_id"), F.lit(buckets)).cast("int")


def passages_of(sections: DataFrame) -> DataFrame:
    """The passages of the current sections, each with its section's heading."""
    current = current_sections_of(sections)
    return passage_chunks_of(current).drop("words").join(current.select("section_id", "heading"), "section_id")


def postings_of(passages: DataFrame) -> DataFrame:
    """One row per word of a passage or its heading: how often the passage's own text has it (0: heading only)."""
    in_text = F.transform(tokens("text"), lambda term: F.struct(term.alias("term"), F.lit(1).alias("hits")))
    in_heading = F.transform(tokens("heading"), lambda term: F.struct(term.alias("term"), F.lit(0).alias("hits")))
    words = passages.select(*PASSAGE, F.inline(F.concat(in_text, in_heading)))
    return words.groupBy(*PASSAGE, "term").agg(F.sum("hits").alias("hits"))


def write_index(sections: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Index the current text of ``sections`` (all revisions) in ``folder``, which must not hold an index yet."""
    passages = passages_of(sections).withColumn("bucket", bucket(buckets))
    passages.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/passages")
    stored = sections.sparkSession.read.schema(passages.schema).parquet(f"{folder}/passages")
    by_word = postings_of(stored).withColumn("bucket", bucket(buckets)).repartitionByRange("term", *PASSAGE)
    by_word.sortWithinPartitions("term", *PASSAGE).write.parquet(f"{folder}/postings")


def search_index(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Passages that hold every word of ``query`` in their text or heading, and at least one in their text.

    Words are runs of ASCII letters and digits in any case; a query without any finds nothing.
    ``hits`` counts the words of the text that the query names.
    """
    words = sorted({word.lower() for word in re.findall("[A-Za-z0-9]+", query)})
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("term").isin(words))
    found = postings.groupBy("bucket", *PASSAGE).agg(F.count(F.lit(1)).alias("words"), F.sum("hits").alias("hits"))
    found = found.where((F.col("words") == len(words)) & (F.col("hits") > 0))
    return spark.read.parquet(f"{folder}/passages").join(found, ["bucket", *PASSAGE]).select(
        *PASSAGE, "docket_id", "section", "heading", "label", "text", "hits"
    )


def rule_text_search(spark: SparkSession, data_dir: str, query: str = "monitoring frequency") -> DataFrame:
    """Index the rule text, then find the paragraphs that hold all words of ``query``."""
    folder = new_work_dir(spark, "rule_index")
    write_index(read_table(spark, data_dir, "rule_sections"), folder)
    return search_index(spark, folder, query)
