"""Text analytics over comment bodies: search, phrases, terms, sentences, sketches.

Tokens are maximal runs of ASCII letters and digits, lower-cased. All jobs
tokenize with native array functions and aggregate with partial
aggregation, so a docket or a term holding a third of the data is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.functions.text import _WS_CLASS, regex_escape, strip_text, tokens
from docketframe.operators.skew import spread_join
from docketframe.plans.comments import comment_table

# Filler words left out of two-word phrases.
PHRASE_STOPWORDS = (
    "the of and to in for on with by this that which our we are is be as at from an a or their i it not"
).split()

# Whole words that mark a sentence as a request to the agency.
REQUEST_WORDS = ("should", "must", "please", "request", "urge")


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def keyword_search(spark: SparkSession, data_dir: str, term: str = "extension") -> DataFrame:
    """Comments whose body holds the search word as a whole token, with hit counts."""
    target = term.lower()
    c = comment_table(spark, data_dir).select("id", "docket_id", tokens("content").alias("t"))
    hits = c.select("id", "docket_id", F.size(F.filter("t", lambda x: x == F.lit(target))).cast("long").alias("hits"))
    return hits.where(F.col("hits") > 0)


def form_letter_key(content: str = "content") -> F.Column:
    """Body tokens joined by single spaces; null when there are none."""
    t = tokens(content)
    return F.when(F.size(t) > 0, F.array_join(t, " "))


def form_letter_groups_of(comments: DataFrame) -> DataFrame:
    c = comments.select("id", "docket_id", form_letter_key().alias("key"))
    keyed = c.where(F.col("key").isNotNull()).select("id", "docket_id", F.sha2("key", 256).alias("key"))
    groups = (
        keyed.groupBy("key")
        .agg(
            F.min("id").alias("group_id"),
            F.count(F.lit(1)).alias("group_size"),
            F.count_distinct("docket_id").alias("dockets"),
        )
        .where(F.col("group_size") >= 2)
    )
    return spread_join(keyed, groups, ["key"], ["id"]).select("id", "group_id", "group_size", "dockets")


def form_letter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments sharing their body text up to case, punctuation and spacing."""
    return form_letter_groups_of(comment_table(spark, data_dir))


def docket_key_phrases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per docket, the k most frequent adjacent token pairs without filler words."""
    stop = F.array(*[F.lit(w) for w in PHRASE_STOPWORDS])
    c = comment_table(spark, data_dir).select("docket_id", tokens("content").alias("t"))
    heads = F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0)))
    pairs = F.transform(heads, lambda w, i: F.struct(w.alias("w1"), F.get(F.col("t"), i + 1).alias("w2")))
    phrases = c.select("docket_id", F.explode(pairs).alias("b")).select("docket_id", "b.w1", "b.w2")
    phrases = phrases.where(~F.array_contains(stop, F.col("w1")) & ~F.array_contains(stop, F.col("w2")))
    counts = phrases.groupBy("docket_id", F.concat_ws(" ", "w1", "w2").alias("phrase")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy("docket_id").orderBy(F.desc("occurrences"), "phrase")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("docket_id", "rank", "phrase", "occurrences")
    )


def docket_distinctive_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per docket, the k terms with the highest tf-idf (each docket one document)."""
    comments = comment_table(spark, data_dir)
    c = comments.select("docket_id", F.explode(tokens("content")).alias("term"))
    tf = c.groupBy("docket_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    dockets = _one_row_key(comments.agg(F.count_distinct("docket_id").alias("D")))
    scored = (
        _one_row_key(tf.join(df_, "term"))
        .join(F.broadcast(dockets), "_k")
        .select("docket_id", "term", (F.col("tf") * F.log(F.col("D") / F.col("df"))).alias("score"))
        .where(F.col("score") > 0)
    )
    w = Window.partitionBy("docket_id").orderBy(F.desc("score"), "term")
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("docket_id", "rank", "term", "score")
    )


def distinct_submitters_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per docket, a HyperLogLog++ estimate of distinct (name, zip) submitters."""
    c = comment_table(spark, data_dir)
    key = F.xxhash64(strip_text(F.lower("submitter.name")), F.col("submitter.address.zip"))
    # The condition sits in the aggregate: a docket with anonymous comments only counts 0.
    named = F.when(F.col("submitter.name").isNotNull(), key)
    return c.groupBy("docket_id").agg(F.approx_count_distinct(named, rsd).alias("submitters"))


def body_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per docket, approximate p50, p90 and p99 of body length in characters."""
    c = comment_table(spark, data_dir).where(F.col("content").isNotNull())
    q = F.percentile_approx(F.length("content"), [0.5, 0.9, 0.99], accuracy)
    stats = c.groupBy("docket_id").agg(F.count(F.lit(1)).alias("comments"), q.alias("q"))
    return stats.select(
        "docket_id", "comments", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Terms making up at least ``share`` of all body tokens, with their counts.

    Counting is one partial aggregation (each task pre-aggregates its own
    tokens), so the counts are exact; the grand total is a one-row aggregate
    of the per-term counts, broadcast to the filter."""
    c = comment_table(spark, data_dir).select(F.explode(tokens("content")).alias("term"))
    counts = c.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    total = _one_row_key(counts.agg(F.sum("count").alias("_total")))
    return (
        _one_row_key(counts)
        .join(F.broadcast(total), "_k")
        .where(F.col("count") >= F.lit(share) * F.col("_total"))
        .select("term", "count")
    )


def sentences(content: str = "content") -> F.Column:
    """Sentences ending at '.', '!' or '?' followed by whitespace or the end."""
    return F.split(F.col(content), r"(?<=[.!?])(?=" + _WS_CLASS + r"|$)")


def request_sentences_of(comments: DataFrame) -> DataFrame:
    pattern = r"(?i)\b(" + "|".join(regex_escape(w) for w in REQUEST_WORDS) + r")\b"
    c = comments.where(F.col("content").isNotNull())
    parts = c.select("id", F.posexplode(sentences()).alias("pos", "s"))
    return parts.select("id", (F.col("pos") + 1).cast("int").alias("pos"), strip_text("s").alias("sentence")).where(
        F.col("sentence").rlike(pattern)
    )


def request_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences that ask the agency to act, numbered among all sentences."""
    return request_sentences_of(comment_table(spark, data_dir))
