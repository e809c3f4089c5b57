"""Topic clusters for reviewers and related-text retrieval for drafting replies.

Both work on tf-idf weighted terms of comment bodies and rule passages.
Clustering uses Spark ML's distributed k-means on hashed tf-idf vectors.
Retrieval brings the rule passages of a docket to parts of its comments, where
a comment's terms meet only the passages that contain them. Scores of comment
and passage pairs stay in the task that sums them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketframe.functions.text import tokens
from docketframe.operators.skew import checked_join
from docketframe.plans.comments import comment_table
from docketframe.plans.sections import current_sections_of, passage_chunks_of
from docketframe.plans.text import PHRASE_STOPWORDS
from docketframe.session import materialize
from docketframe.sources.tables import read_table

#: Weighted terms of comments that one task compares with their docket's passages at once.
TERMS_AT_ONCE = 200_000


def _content_terms(df: DataFrame, text: str) -> F.Column:
    stop = F.array(*[F.lit(w) for w in PHRASE_STOPWORDS])
    return F.filter(tokens(text), lambda t: ~F.array_contains(stop, t) & (F.length(t) > 2))


def comment_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8, top_terms: int = 5) -> DataFrame:
    """Each comment's topic cluster, the cluster's size and its most frequent terms."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    c = comment_table(spark, data_dir).select("id", "docket_id", "content")
    docs = c.select("id", "docket_id", _content_terms(c, "content").alias("terms"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=7),
        ]
    )
    assigned = pipeline.fit(docs).transform(docs).select("id", "docket_id", "terms", F.col("cluster").cast("int"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    counts = assigned.select("cluster", F.explode("terms").alias("term")).groupBy("cluster", "term").count()
    w = Window.partitionBy("cluster").orderBy(F.desc("count"), "term")
    labels = (
        counts.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top_terms)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("t"))
        .select("cluster", F.transform("t", lambda x: x["term"]).alias("top_terms"))
    )
    return assigned.join(sizes, "cluster").join(labels, "cluster", "left").select(
        "id", "docket_id", "cluster", "cluster_size", "top_terms"
    )


def tfidf_terms(docs: DataFrame) -> DataFrame:
    """(doc, docket_id, term, w): L2-normalised tf-idf weights, idf per docket."""
    tf = docs.select("doc", "docket_id", F.explode("terms").alias("term")).groupBy("doc", "docket_id", "term").count()
    n_docs = docs.groupBy("docket_id").agg(F.count(F.lit(1)).alias("n_docs"))
    df_ = tf.groupBy("docket_id", "term").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(df_, ["docket_id", "term"]).join(n_docs, "docket_id").select(
        "doc", "docket_id", "term", (F.col("count") * F.log(1 + F.col("n_docs") / F.col("df"))).alias("w")
    )
    norms = raw.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, "doc").select("doc", "docket_id", "term", (F.col("w") / F.col("norm")).alias("w"))


def _best_of_part(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of the weighted terms of some comments and of all passages of their docket."""

    def best(comments: pa.Table, passages: pa.Table) -> pa.Table:
        terms = passages["term"].unique().sort()
        names, passage = np.unique(passages["doc"].to_numpy(), return_inverse=True)
        term = pc.index_in(passages["term"], terms).to_numpy()
        order = np.argsort(term, kind="stable")
        passage, weight = passage[order], passages["w"].to_numpy()[order]
        starts = np.searchsorted(term[order], np.arange(len(terms) + 1))

        comments = comments.append_column("place", pc.index_in(comments["term"], terms))
        comments = comments.filter(pc.is_valid(comments["place"])).sort_by([("doc", "ascending"), ("place", "ascending")])
        places, weights = comments["place"].to_numpy(), comments["w"].to_numpy()
        each = pc.run_end_encode(comments["doc"].combine_chunks()) if len(comments) else None
        rows, first = [], 0
        for query, end in zip(each.values.to_pylist(), each.run_ends.to_pylist()) if each else ():
            at, count = starts[places[first:end]], np.diff(starts)[places[first:end]]
            # The passages of every term, one term after the other.
            met = np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())
            products = np.repeat(weights[first:end], count) * weight[met]
            scores = np.bincount(passage[met], products, len(names))
            for rank, found in enumerate(np.argsort(-scores, kind="stable")[:k], 1):
                if scores[found] > 0:
                    rows.append((query, comments["docket_id"][first].as_py(), rank, names[found], scores[found]))
            first = end
        columns = zip(*rows) if rows else [()] * 5
        types = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query", "docket_id", "rank", "doc", "score"])

    return best


def closest_passages(weights: DataFrame, k: int) -> DataFrame:
    """(query, docket_id, rank, doc, score): for each comment the ``k`` passages of its docket
    with the highest sums of products of ``weights``, rows as ``tfidf_terms`` gives them.

    Comments of a docket are dealt to parts of about ``TERMS_AT_ONCE`` terms, and each part
    gets all passages of the docket."""
    comments = weights.where(F.col("doc").startswith("comment:"))
    passages = weights.where(F.col("doc").startswith("passage:"))
    parts = comments.groupBy("docket_id").agg(F.ceil(F.count(F.lit(1)) / TERMS_AT_ONCE).alias("parts"))
    parts = materialize(parts.where("docket_id is not null"), "parts")
    dealt = checked_join(comments, parts, ["docket_id"]).withColumn("part", F.pmod(F.xxhash64("doc"), "parts"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    copies = checked_join(passages, parts, ["docket_id"]).select(*[F.col(c).alias(c) for c in weights.columns], every_part)
    keys = ["docket_id", "part"]
    together = dealt.drop("parts").groupBy(*keys).cogroup(copies.groupBy(*keys))
    return together.applyInArrow(_best_of_part(k), "query string, docket_id string, rank int, doc string, score double")


def semantic_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each comment, the k rule passages of its docket most similar to it
    (tf-idf cosine over comments and passages), to draft a reply from.

    Targets are passages only: their number per docket is bounded by the rule
    text, so comments are never paired with each other."""
    c = comment_table(spark, data_dir).select("id", "docket_id", "content")
    passages = passage_chunks_of(current_sections_of(read_table(spark, data_dir, "rule_sections")))
    docs = c.select(
        F.concat(F.lit("comment:"), "id").alias("doc"), "docket_id", _content_terms(c, "content").alias("terms")
    ).unionByName(
        passages.select(
            F.concat(F.lit("passage:"), F.col("section_id").cast("string"), F.lit(":"), F.col("para_no").cast("string")).alias("doc"),
            "docket_id",
            _content_terms(passages, "text").alias("terms"),
        )
    )
    return closest_passages(materialize(tfidf_terms(docs), "weights"), k).select(
        F.regexp_replace("query", "^comment:", "").alias("id"),
        "docket_id",
        F.split("doc", ":")[0].alias("kind"),
        "rank",
        F.regexp_replace("doc", "^[a-z]+:", "").alias("target"),
        "score",
    )
