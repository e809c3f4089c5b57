"""Submitter entity resolution as connected components.

Two comments belong to one entity when they share a normalised (name, ZIP5)
or a normalised (organization, street line) key, at any chain length. Links
are never enumerated as comment pairs: every comment links to the smallest id
among those with its key, and connected components of these links are the
entities. A key shared by a third of all comments is combined map-side and its
comments are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketframe.functions.text import normalise_name
from docketframe.operators.components import connected_components
from docketframe.operators.skew import spread_join
from docketframe.plans.comments import comment_table
from docketframe.session import materialize


def link_keys(comments: DataFrame) -> DataFrame:
    """(id, key) for every linking key a comment carries."""
    s = F.col("submitter")
    name, zip_ = s["name"], s["address"]["zip"]
    org, line1 = s["organization"], s["address"]["line1"]
    person = F.when(
        name.isNotNull() & zip_.isNotNull(), F.concat_ws("\u0001", F.lit("n"), normalise_name(name), F.substring(zip_, 1, 5))
    )
    office = F.when(
        org.isNotNull() & line1.isNotNull(), F.concat_ws("\u0001", F.lit("o"), normalise_name(org), normalise_name(line1))
    )
    keys = comments.select("id", F.explode(F.array(person, office)).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id in each node's component of the
    node-key graph given by ``edges`` (id, key)."""
    first = edges.groupBy("key").agg(F.min("id").alias("first"))
    links = spread_join(edges, materialize(first, "keys"), ["key"], ["id"])
    found = connected_components(links.select(F.col("id").alias("src"), F.col("first").alias("dst")))
    labels = nodes.distinct().join(found.withColumnRenamed("node", "id"), "id", "left")
    return labels.select("id", F.coalesce("component", "id").alias("label"))


def submitter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment with a submitter name or organization: its entity (smallest
    id in its component) and the entity's size."""
    c = comment_table(spark, data_dir).select("id", "submitter")
    nodes = c.where(F.col("submitter.name").isNotNull() | F.col("submitter.organization").isNotNull()).select("id")
    edges = link_keys(c).join(nodes, "id", "left_semi")
    labels = components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("entity_id"), "size")
