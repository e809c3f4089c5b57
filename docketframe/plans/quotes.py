"""Word-for-word quotes of rule text in comments and in the letters that came with them.

Runs of ``n`` words that a text and a section share are found by a join on their hashes.
Shared runs that follow one another in both are one longer quote, so that each quote is
as long as it can be. Common passages cost one short row for each place they are quoted at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.functions.text import tokens
from docketframe.operators.skew import checked_join
from docketframe.plans.comments import comment_table
from docketframe.session import materialize
from docketframe.sources.tables import read_table

QUOTE_WORDS = 8


def letter_tokens(pages: DataFrame) -> DataFrame:
    """``(comment_id, tokens)`` of each letter, read on across its readable pages.

    Of scans of one page the latest counts, ties to the largest ``page_id``.
    """
    readable = pages.where(F.col("text").isNotNull())
    page = F.max_by("text", F.struct("scanned_at", "page_id")).alias("text")
    latest = readable.groupBy("comment_id", "page_no").agg(page).select("comment_id", "page_no", tokens("text").alias("tokens"))
    in_order = F.array_sort(F.collect_list(F.struct("page_no", "tokens")))
    return latest.groupBy("comment_id").agg(F.flatten(in_order["tokens"]).alias("tokens"))


def word_runs(texts: DataFrame, n: int) -> DataFrame:
    """Every run of ``n`` words of ``tokens`` as a 128-bit hash, with its place from 1, in place of the tokens."""
    starts = F.sequence(F.lit(1), F.size("tokens") - n + 1)
    runs = F.transform(
        starts,
        lambda at: F.struct(
            at.alias("pos"),
            F.xxhash64(F.slice("tokens", at, n)).alias("run_a"),
            F.xxhash64(F.lit(1), F.slice("tokens", at, n)).alias("run_b"),
        ),
    )
    return texts.where(F.size("tokens") >= n).select("*", F.inline(runs)).drop("tokens")


def quotes_of(texts: DataFrame, sections: DataFrame, n: int = QUOTE_WORDS) -> DataFrame:
    """Longest common runs of at least ``n`` words, one row for each pair of places.

    ``texts`` holds ``id``, ``source``, ``docket_id`` and ``tokens``; ``sections`` holds
    ``section_id``, ``docket_id`` and ``tokens``. Only texts and sections of one docket are compared.
    """
    sections = materialize(sections.select("section_id", "docket_id", "tokens"), "sections")
    written = materialize(word_runs(sections, n).withColumnRenamed("pos", "section_pos"), "runs")
    runs = word_runs(texts.select("id", "source", "docket_id", "tokens"), n)
    shared = checked_join(runs, written, ["docket_id", "run_a", "run_b"])
    line = ["id", "source", "docket_id", "section_id", "offset"]
    shared = shared.withColumn("offset", F.col("pos") - F.col("section_pos"))
    # Within one offset, places that follow one another keep their distance to the row number.
    quote = F.col("pos") - F.row_number().over(Window.partitionBy(*line).orderBy("pos"))
    quotes = shared.withColumn("quote", quote).groupBy(*line, "quote").agg(
        F.min("pos").alias("pos"), (F.count("*") + n - 1).cast("int").alias("words")
    )
    section_pos = F.col("pos") - F.col("offset")
    return checked_join(quotes.drop("quote", "docket_id"), sections, ["section_id"]).select(
        "id",
        "source",
        "pos",
        "section_id",
        section_pos.alias("section_pos"),
        "docket_id",
        "words",
        F.array_join(F.slice("tokens", section_pos, F.col("words")), " ").alias("quote"),
    )


def rule_quotes(spark: SparkSession, data_dir: str, n: int = QUOTE_WORDS) -> DataFrame:
    """Where comment bodies and letters quote any revision of their docket's rule text."""
    comments = comment_table(spark, data_dir).select("id", "docket_id", tokens("content").alias("tokens"))
    bodies = comments.withColumn("source", F.lit("body"))
    letters = letter_tokens(read_table(spark, data_dir, "letter_pages")).withColumnRenamed("comment_id", "id")
    letters = letters.join(comments.select("id", "docket_id"), "id").withColumn("source", F.lit("letter"))
    sections = read_table(spark, data_dir, "rule_sections").select("section_id", "docket_id", tokens("body").alias("tokens"))
    return quotes_of(bodies.unionByName(letters), sections, n)
