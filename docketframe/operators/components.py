"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node, where
    ``component`` is the smallest node that links reach.

    ``edges`` holds ``src`` and ``dst`` in either direction; nulls, loops and
    repeated edges are ignored. Each pass lets every node point at its smallest
    neighbour, follows the pointers to their roots by doubling, and merges each
    tree into its root. Every pass at least halves the nodes that still have
    edges, so the number of jobs grows with the logarithm of the graph, however
    long its chains are. Each intermediate table is written once to the shared
    checkpoint folder, so a lost executor costs one step at most.
    """
    links = _distinct_links(edges)
    passes = []
    while not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        parents = both.groupBy("src").agg(F.min("dst").alias("dst"))
        parents = parents.select(F.col("src").alias("node"), F.least("src", "dst").alias("parent"))
        roots = _follow_to_roots(materialize(parents, "parents"))
        passes.append(roots)
        as_src = roots.select(F.col("node").alias("src"), F.col("parent").alias("src_root"))
        as_dst = roots.select(F.col("node").alias("dst"), F.col("parent").alias("dst_root"))
        merged = links.join(as_src, "src").join(as_dst, "dst")
        links = _distinct_links(merged.select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst")))
    if not passes:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = passes.pop().withColumnRenamed("parent", "component")
    while passes:
        later = labels.withColumnRenamed("node", "parent")
        earlier = passes.pop().join(later, "parent", "left")
        labels = earlier.select("node", F.coalesce("component", "parent").alias("component"))
    return labels


def _distinct_links(edges: DataFrame) -> DataFrame:
    """The links between different nodes, each once."""
    ordered = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return materialize(ordered.distinct(), "links")


def _follow_to_roots(parents: DataFrame) -> DataFrame:
    """Replace each parent by its own parent until all point at a root."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = parents.join(above, "parent").select(
            "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")
        )
        jumped = materialize(jumped, "roots")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents
