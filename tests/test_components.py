"""Connected components against a direct union of sets, and joins on hot keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docketframe.operators.components import connected_components
from docketframe.operators.skew import spread_join


def smallest_reachable(edges):
    label = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
    return label


def test_components_match_direct_labels(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1150))
    shuffled = rng.sample(range(2000, 2080), 80)
    edges = [*zip(chain, chain[1:]), *zip(shuffled, shuffled[1:])]
    edges += [(7, n) for n in range(8, 60)] + [(rng.randrange(3000, 3090), rng.randrange(3000, 3090)) for _ in range(60)]
    edges += [(5, 5), (None, 6), (8, 7), (8, 7)]
    table = spark.createDataFrame(edges, "src long, dst long")
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == smallest_reachable(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "src long, dst long")).collect() == []


def test_spread_join_equals_plain_join(spark):
    large = spark.createDataFrame([(i, 0 if i % 3 else i) for i in range(300)], "id long, k long")
    small = spark.createDataFrame([(0, "hot"), (3, "three")], "k long, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = large.join(small, "k", how)
        spread = spread_join(large, small, ["k"], ["id"], how)
        assert sorted(spread.select(plain.columns).collect()) == sorted(plain.collect())


def test_copies_of_the_small_side_are_not_broadcast(spark):
    large = spark.range(100).withColumn("k", F.col("id") % 3)
    small = spark.createDataFrame([(0, "text")], "k long, v string")
    joined = spread_join(large, small, ["k"], ["id"])
    assert joined.count() == 34
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_entities_follow_chains_of_any_length(spark):
    from docketframe.plans.entities import components

    ids = [f"c{i:04}" for i in range(130)]
    edges = [(ids[i], f"k{j}") for i in range(130) for j in (i, i + 1)] + [("lone", "own")]
    nodes = spark.createDataFrame([(i,) for i in [*ids, "lone", "keyless"]], "id string")
    found = {r.id: r.label for r in components(nodes, spark.createDataFrame(edges, "id string, key string")).collect()}
    assert found == dict.fromkeys(ids, ids[0]) | {"lone": "lone", "keyless": "keyless"}


def test_agencies_of_any_depth_and_cycles(spark):
    from docketframe.plans.comments import agency_closure

    chain = [(f"a{i}", f"a{i - 1}" if i else None) for i in range(70)] + [("x", "y"), ("y", "x")]
    found = agency_closure(spark.createDataFrame(chain, "agency_code string, parent_code string")).collect()
    deepest = {r.ancestor_code: r.distance for r in found if r.agency_code == "a69"}
    assert deepest == {f"a{i}": 69 - i for i in range(70)}
    assert sorted((r.ancestor_code, r.distance) for r in found if r.agency_code == "x") == [("x", 0), ("y", 1)]
