"""Reviewer tags: votes, consensus, agreement and a learned form-letter flag.

A tag is normalised by trimming, lower-casing and turning runs of spaces into
'_'. Each (comment, reviewer) casts one vote: the normalised tag of its
latest row (ties: smallest tag); repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import strip_text
from docketframe.plans.comments import comment_table
from docketframe.plans.text import form_letter_key
from docketframe.session import new_work_dir
from docketframe.sources.tables import read_table

FORM_LETTER = "form_letter"


def normalise_tag(c: str = "tag") -> F.Column:
    return F.regexp_replace(F.lower(strip_text(c)), " +", "_")


def votes_of(tags: DataFrame) -> DataFrame:
    """One vote per (comment_id, reviewer)."""
    t = tags.select("comment_id", "reviewer", "tagged_at", normalise_tag().alias("tag"))
    return t.groupBy("comment_id", "reviewer").agg(
        F.min_by("tag", F.struct(-F.unix_micros("tagged_at"), F.col("tag"))).alias("tag")
    )


def consensus_of(votes: DataFrame) -> DataFrame:
    per_tag = votes.groupBy("comment_id", "tag").agg(F.count(F.lit(1)).alias("votes"))
    best = per_tag.groupBy("comment_id").agg(
        F.min_by(F.struct("tag", "votes"), F.struct(-F.col("votes"), F.col("tag"))).alias("b"),
        F.sum("votes").alias("voters"),
    )
    return best.select(
        "comment_id",
        "b.tag",
        F.col("voters").cast("long").alias("voters"),
        "b.votes",
        (F.col("b.votes") / F.col("voters")).alias("agreement"),
    )


def tag_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged comment: the majority tag, its votes, voters and agreement."""
    return consensus_of(votes_of(read_table(spark, data_dir, "comment_tags")))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer pair: comments both voted on and how often they agreed.

    Votes are first reduced to one per (comment, reviewer), so a comment
    contributes at most one pair per two reviewers who actually voted on it,
    however often rows repeat."""
    v = votes_of(read_table(spark, data_dir, "comment_tags"))
    a = v.select("comment_id", F.col("reviewer").alias("reviewer_a"), F.col("tag").alias("tag_a"))
    b = v.select("comment_id", F.col("reviewer").alias("reviewer_b"), F.col("tag").alias("tag_b"))
    pairs = a.join(b, "comment_id").where(F.col("reviewer_a") < F.col("reviewer_b"))
    return pairs.groupBy("reviewer_a", "reviewer_b").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.col("tag_a") == F.col("tag_b")).cast("long").alias("agreed"),
    ).withColumn("rate", F.col("agreed") / F.col("shared"))


def tag_counts_per_docket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per docket and consensus tag, how many comments carry it ('untagged' for none)."""
    consensus = consensus_of(votes_of(read_table(spark, data_dir, "comment_tags"))).select(
        F.col("comment_id").alias("id"), "tag"
    )
    c = comment_table(spark, data_dir).select("id", "docket_id").join(consensus, "id", "left")
    return c.groupBy("docket_id", F.coalesce("tag", F.lit("untagged")).alias("tag")).agg(
        F.count(F.lit(1)).alias("comments")
    )


def is_test_id(c: str = "id") -> F.Column:
    """Held-out split: ids ending in an even digit."""
    return F.col(c).rlike("[02468]$")


# Weak supervision: every comment also carries a label read from its content
# alone (its normalised text is shared with another comment). It weighs this
# much against a reviewer's label, however many of either there are.
CONTENT_LABEL_WEIGHT = 0.05


def form_letter_classifier(spark: SparkSession, data_dir: str, num_features: int = 1 << 16) -> DataFrame:
    """Score every comment for being a form letter, learning from reviewer tags.

    Features are hashed tf-idf of body tokens plus how many other comments
    share the body text (a form letter is sent by many). A weighted logistic
    regression is fitted on the reviewer labels outside the held-out split
    (classes balanced) together with a low-weight label that every comment
    gets from its content: shared text means form letter. The content label
    keeps the model sensible when the training labels are few or all of one
    class."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, VectorAssembler

    from pyspark.ml.functions import vector_to_array

    comments = comment_table(spark, data_dir).select("id", "content")
    consensus = consensus_of(votes_of(read_table(spark, data_dir, "comment_tags"))).select(
        F.col("comment_id").alias("id"), (F.col("tag") == FORM_LETTER).alias("is_form")
    )
    keyed = comments.withColumn("key", F.sha2(form_letter_key(), 256))
    copies = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    data = (
        keyed.join(copies, "key", "left")
        .join(consensus, "id", "left")
        .select(
            "id",
            F.coalesce("copies", F.lit(1)).alias("copies"),
            F.coalesce(F.transform(F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit("[A-Za-z0-9]+"), 0), F.lower), F.array()).alias("tokens"),
            F.col("is_form").isNotNull().alias("labelled"),
            F.col("is_form").cast("double").alias("label"),
        )
        .withColumn("copy_signal", F.log1p(F.col("copies") - 1))
    )
    reviewed = data.where(F.col("labelled") & ~is_test_id())
    counts = reviewed.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("pos")
    ).first()
    n_real, n_pos = counts["n"], counts["pos"]
    pos_w = n_real / (2.0 * n_pos) if n_pos else 0.0
    neg_w = n_real / (2.0 * (n_real - n_pos)) if n_real - n_pos else 0.0
    real = reviewed.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_w)).otherwise(F.lit(neg_w)))
    prior = data.withColumn("label", (F.col("copies") > 1).cast("double")).withColumn("weight", F.lit(CONTENT_LABEL_WEIGHT))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf"),
            VectorAssembler(inputCols=["tfidf", "copy_signal"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50),
        ]
    )
    # A saved model leaves out the training summary, which holds on to the session and so cannot go to tasks.
    path = new_work_dir(spark, "form-letter-model")
    pipeline.fit(real.unionByName(prior)).save(path)
    scored = PipelineModel.load(path).transform(data)
    score = vector_to_array("probability")[1]
    return scored.select(
        "id", score.alias("score"), (score >= 0.5).alias("is_form_letter"), "labelled"
    )
