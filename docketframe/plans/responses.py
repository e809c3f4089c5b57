"""Review rows for answering comments: all that bears on a comment, beside its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.operators.skew import spread_join
from docketframe.plans.comments import comment_table
from docketframe.plans.sections import bm25_top_sections, citations_of, cited_passages_of, current_sections_of
from docketframe.plans.text import form_letter_groups_of, request_sentences_of
from docketframe.sources.tables import read_table


def listed_per_comment(rows: DataFrame, order: str, value: str | list[str], name: str) -> DataFrame:
    """Per comment id, its rows' ``value`` (a column, or several as a struct) as one array in ``order``."""
    item = F.col(value) if isinstance(value, str) else F.struct(*value)
    found = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), item.alias("item")))).alias("rows"))
    return found.select("id", F.col("rows.item").alias(name))


def response_drafts_of(comments: DataFrame, sections: DataFrame) -> DataFrame:
    """One row per comment: its requests, the rule text it cites (each place once), the sections
    that match it best, and its form-letter group (null and 1 without one).

    The arrays hold parts of one comment, so their size is bounded by its text."""
    current = current_sections_of(sections)
    places = citations_of(comments, sections).where("known").groupBy("id", "docket_id", "section", "paragraph")
    cited = cited_passages_of(places.agg(F.min("pos").alias("pos")), current)
    text = current.select("docket_id", "section", "heading", "body")
    matches = spread_join(bm25_top_sections(comments, current), text, ["docket_id", "section"], ["id"])
    parts = [
        listed_per_comment(request_sentences_of(comments), "pos", "sentence", "requests"),
        listed_per_comment(cited, "pos", ["section", "paragraph", "text"], "cited"),
        listed_per_comment(matches, "rank", ["rank", "section", "heading", "body"], "matches"),
    ]
    drafts = comments.select("id", "docket_id", "content")
    for part in parts:
        drafts = drafts.join(part, "id", "left")
    drafts = drafts.join(form_letter_groups_of(comments).drop("dockets"), "id", "left")
    arrays = [F.coalesce(name, F.array().cast(drafts.schema[name].dataType)).alias(name) for name in ("requests", "cited", "matches")]
    size = F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")
    return drafts.select("id", "docket_id", "content", *arrays, "group_id", size)


def comment_response_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that an agency needs beside a comment to answer it."""
    return response_drafts_of(comment_table(spark, data_dir), read_table(spark, data_dir, "rule_sections"))
