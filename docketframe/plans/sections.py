"""Rule-text jobs: current sections, hierarchy, revisions, passages, citations
and keyword retrieval against comments.

A section number is its ``section_no`` with '§' and all whitespace removed,
so '§ 195.3' and '§195.3' name the same section. The current text of a
section is its highest revision (ties: latest published_at, then smallest
section_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.functions.text import _WS_CLASS, tokens
from docketframe.operators.skew import spread_join
from docketframe.plans.comments import comment_table
from docketframe.session import materialize
from docketframe.sources.tables import read_table

# A citation: '§' and optional spaces, 'CFR ' or 'Section ', then the section
# number (digits '.' digits) and an optional lower-case paragraph letter.
CITATION_PATTERN = r"(?:§ *|CFR |Section )([0-9]+\.[0-9]+)(?:\(([a-z])\))?"

BM25_K1, BM25_B = 1.2, 0.75
PARAGRAPH_BREAK = "\n\n"


def section_number(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), "[§" + _WS_CLASS[1:-1] + "]", "")


def strip_all_whitespace(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), _WS_CLASS, "")


def _revision_order(latest: bool) -> F.Column:
    rev = F.col("revision")
    return F.struct(-rev if latest else rev, -F.unix_micros("published_at"), F.col("section_id"))


def current_sections_of(sections: DataFrame) -> DataFrame:
    numbered = sections.withColumn("section", section_number("section_no"))
    best = numbered.groupBy("docket_id", "section").agg(
        F.min_by(F.struct(*[c for c in numbered.columns if c not in ("docket_id", "section")]), _revision_order(True)).alias("r")
    )
    return best.select(
        "docket_id",
        "section",
        "r.section_id",
        "r.revision",
        "r.heading",
        "r.body",
        F.regexp_replace(F.col("r.parent_no"), _WS_CLASS, "").alias("parent"),
    )


def current_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every rule section."""
    return current_sections_of(read_table(spark, data_dir, "rule_sections"))


def section_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current section's root, depth, ancestor path and descendant count.

    Paths grow one ancestor per pass (a join on the narrow node table), so
    the loop runs as many passes as the deepest chain; a parent cycle ends at
    the first repeated section."""
    cur = current_sections_of(read_table(spark, data_dir, "rule_sections")).select("docket_id", "section", "parent")
    nodes = cur.select("docket_id", "section")
    resolved = cur.join(
        nodes.withColumnRenamed("section", "parent"), ["docket_id", "parent"], "left_semi"
    ).select("docket_id", "section", "parent")
    parent_of = resolved.select("docket_id", F.col("section").alias("cursor"), F.col("parent").alias("next"))
    walk = cur.join(resolved.select("docket_id", "section", F.col("parent").alias("cursor")), ["docket_id", "section"], "left").select(
        "docket_id", "section", F.array("section").alias("path"), "cursor"
    )
    while True:
        open_ = walk.where(F.col("cursor").isNotNull() & ~F.array_contains("path", F.col("cursor")))
        if open_.isEmpty():
            break
        walk = materialize(
            walk.join(parent_of, ["docket_id", "cursor"], "left")
            .select(
                "docket_id",
                "section",
                F.when(
                    F.col("cursor").isNotNull() & ~F.array_contains("path", F.col("cursor")),
                    F.concat(F.array("cursor"), "path"),
                ).otherwise(F.col("path")).alias("path"),
                F.when(
                    F.col("cursor").isNotNull() & ~F.array_contains("path", F.col("cursor")), F.col("next")
                ).alias("cursor"),
            )
        )
    paths = walk.select("docket_id", "section", "path")
    below = (
        paths.select("docket_id", F.explode(F.slice("path", 1, F.size("path") - 1)).alias("section"))
        .groupBy("docket_id", "section")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    return paths.join(below, ["docket_id", "section"], "left").select(
        "docket_id",
        "section",
        F.col("path")[0].alias("root"),
        (F.size("path") - 1).cast("int").alias("depth"),
        F.array_join("path", " > ").alias("path"),
        F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"),
    )


def paragraphs(body: str = "body") -> F.Column:
    """Passages of a body, split at blank lines."""
    return F.split(F.col(body), PARAGRAPH_BREAK, -1)


def section_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs added, removed or changed between the first and latest revision."""
    numbered = read_table(spark, data_dir, "rule_sections").withColumn("section", section_number("section_no"))
    payload = F.struct("revision", "published_at", "section_id", "body")
    ends = numbered.groupBy("docket_id", "section").agg(
        F.count_distinct("revision").alias("revisions"),
        F.min_by(payload, _revision_order(False)).alias("first"),
        F.min_by(payload, _revision_order(True)).alias("last"),
    ).where(F.col("revisions") > 1)

    def labelled(side: str) -> DataFrame:
        parts = ends.select("docket_id", "section", F.posexplode(paragraphs(f"{side}.body")).alias("n", "text"))
        parts = parts.withColumn("label", F.regexp_extract("text", r"^\([^)]*\)", 0)).where(F.col("label") != "")
        return parts.groupBy("docket_id", "section", "label").agg(F.min_by("text", "n").alias(side))

    keys = ["docket_id", "section", "label"]
    both = labelled("first").join(labelled("last"), keys, "full_outer")
    change = (
        F.when(F.col("first").isNull(), F.lit("added"))
        .when(F.col("last").isNull(), F.lit("removed"))
        .when(F.col("first") != F.col("last"), F.lit("changed"))
    )
    return both.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def passage_chunks_of(current: DataFrame) -> DataFrame:
    parts = current.select("section_id", "docket_id", "section", F.posexplode(paragraphs()).alias("n", "text"))
    kept = parts.where(F.length("text") > 0)
    w = Window.partitionBy("section_id").orderBy("n")
    words = F.size(F.filter(F.split("text", _WS_CLASS + "+"), lambda x: x != ""))
    return kept.select(
        "section_id",
        "docket_id",
        "section",
        F.row_number().over(w).cast("int").alias("para_no"),
        F.when(F.col("text").rlike(r"^\([A-Za-z]\)"), F.substring("text", 1, 3)).alias("label"),
        "text",
        words.cast("int").alias("words"),
    )


def passage_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sections split into labelled paragraph passages."""
    return passage_chunks_of(current_sections_of(read_table(spark, data_dir, "rule_sections")))


def citations_of(comments: DataFrame, sections: DataFrame) -> DataFrame:
    """Every citation in comment bodies, numbered per comment, with whether the
    comment's docket has that section."""
    found = comments.select(
        "id",
        "docket_id",
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(CITATION_PATTERN), 1).alias("s"),
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(CITATION_PATTERN), 2).alias("p"),
    )
    rows = found.select("id", "docket_id", "p", F.posexplode("s").alias("i", "section")).select(
        "id",
        (F.col("i") + 1).cast("int").alias("pos"),
        "docket_id",
        "section",
        F.nullif(F.get(F.col("p"), F.col("i")), F.lit("")).alias("paragraph"),
    )
    known = sections.select("docket_id", section_number("section_no").alias("section")).distinct()
    return rows.join(known.withColumn("known", F.lit(True)), ["docket_id", "section"], "left").select(
        "id", "pos", "docket_id", "section", "paragraph", F.coalesce("known", F.lit(False)).alias("known")
    )


def section_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-section citations in comment bodies, resolved against the rule text."""
    return citations_of(comment_table(spark, data_dir), read_table(spark, data_dir, "rule_sections"))


def cited_passages_of(citations: DataFrame, current: DataFrame) -> DataFrame:
    """Each citation with the heading of its section and the text it names: the paragraph of
    that letter, or without a letter the whole body. Null where the rule has no such text."""
    labelled = passage_chunks_of(current).withColumn("paragraph", F.regexp_extract("label", r"^\(([a-z])\)$", 1))
    passages = labelled.where("paragraph != ''").groupBy("docket_id", "section", "paragraph").agg(F.min_by("text", "para_no").alias("passage"))
    sections = current.select("docket_id", "section", "heading", "body")
    found = spread_join(citations, sections, ["docket_id", "section"], ["id", "pos"], "left")
    found = spread_join(found, passages, ["docket_id", "section", "paragraph"], ["id", "pos"], "left")
    text = F.when(F.col("paragraph").isNull(), F.col("body")).otherwise(F.col("passage"))
    return found.select("id", "pos", "docket_id", "section", "paragraph", "heading", text.alias("text"))


def cited_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule text that each citation in a comment names."""
    sections = read_table(spark, data_dir, "rule_sections")
    return cited_passages_of(citations_of(comment_table(spark, data_dir), sections), current_sections_of(sections))


def section_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cited section: distinct citing comments, citations and heading."""
    sections = read_table(spark, data_dir, "rule_sections")
    cites = citations_of(comment_table(spark, data_dir), sections).where("known")
    counts = cites.groupBy("docket_id", "section").agg(
        F.count_distinct("id").alias("comments"), F.count(F.lit(1)).alias("citations")
    )
    heads = current_sections_of(sections).select("docket_id", "section", "heading")
    return counts.join(heads, ["docket_id", "section"], "left").select(
        "docket_id", "section", "heading", "comments", "citations"
    )


def bm25_top_sections(comments: DataFrame, current: DataFrame, k: int = 3) -> DataFrame:
    """Per comment, the k current sections of its docket with the best BM25 score.

    Scoring is a postings join: comment terms meet only the sections of the
    same docket that contain them, on (docket_id, term). The postings grow with the
    rule text, of which Spark only knows the much smaller file size, so their joins
    are shuffled and never collected on the driver to be broadcast."""
    docs = current.select(
        "docket_id", "section", tokens(F.concat_ws(" ", "heading", "body")).alias("t")
    ).withColumn("len", F.size("t"))
    stats = docs.groupBy("docket_id").agg(F.count(F.lit(1)).alias("n_sections"), F.avg("len").alias("avglen"))
    postings = docs.select("docket_id", "section", "len", F.explode("t").alias("term")).groupBy(
        "docket_id", "section", "len", "term"
    ).agg(F.count(F.lit(1)).alias("f"))
    df_ = postings.groupBy("docket_id", "term").agg(F.count(F.lit(1)).alias("n_with_term"))
    idf = F.log(1 + (F.col("n_sections") - F.col("n_with_term") + 0.5) / (F.col("n_with_term") + 0.5))
    norm = F.col("f") * (BM25_K1 + 1) / (
        F.col("f") + BM25_K1 * (1 - BM25_B + BM25_B * F.col("len") / F.col("avglen"))
    )
    weights = postings.join(df_.hint("merge"), ["docket_id", "term"]).join(stats, "docket_id").select(
        "docket_id", "term", "section", (idf * norm).alias("w")
    )
    query = (
        comments.select("id", "docket_id", F.explode(tokens("content")).alias("term"))
        .groupBy("id", "docket_id", "term")
        .agg(F.count(F.lit(1)).alias("q"))
    )
    scores = (
        query.join(weights.hint("merge"), ["docket_id", "term"])
        .groupBy("id", "docket_id", "section")
        .agg(F.sum(F.col("q") * F.col("w")).alias("score"))
        .where(F.col("score") > 0)
    )
    w = Window.partitionBy("id").orderBy(F.desc("score"), "section")
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("id", "rank", "docket_id", "section", "score")
    )


def section_retrieval(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each comment, the k best-matching current sections of its docket (BM25)."""
    current = current_sections_of(read_table(spark, data_dir, "rule_sections"))
    return bm25_top_sections(comment_table(spark, data_dir), current, k)
