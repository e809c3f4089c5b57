"""Rule passages closest to a comment."""

from collections import defaultdict

import pytest

from docketframe.plans import topics


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    own = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    below = sum(shuffled_rows(children.apply(i)) for i in range(children.size()))
    return below + (own.get().value() if own.isDefined() and "Exchange" in plan.nodeName() else 0)


def test_best_passages_without_shuffling_pairs(spark, monkeypatch):
    monkeypatch.setattr(topics, "TERMS_AT_ONCE", 100)
    # Made-up weights: every comment shares three to seven terms with every passage of its docket.
    rows = [
        (f"{kind}:{docket}{n}", docket, f"t{term}", float((n * 7 + term * 5) % 11 + 1))
        for docket in ("A", "B")
        for kind in ("comment", "passage")
        for n in range(40)
        for term in range(10)
        if (n + term) % 10 < (5 if kind == "comment" else 8)
    ]
    rows += [("comment:none", "C", "t1", 1.0), ("comment:other", "A", "unknown", 1.0), ("passage:only", "D", "t1", 1.0)]
    weights = spark.createDataFrame(rows, "doc string, docket_id string, term string, w double")
    scores = defaultdict(lambda: defaultdict(float))
    passages = defaultdict(list)
    for doc, docket, term, w in rows:
        if doc.startswith("passage"):
            passages[docket, term].append((doc, w))
    for doc, docket, term, w in rows:
        if doc.startswith("comment"):
            for passage, v in passages[docket, term]:
                scores[doc, docket][passage] += w * v
    expected = {
        (query, docket, rank, doc, score)
        for (query, docket), found in scores.items()
        for rank, (doc, score) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:3], 1)
    }
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        best = topics.closest_passages(weights, 3)
        found = best.collect()
        moved = shuffled_rows(best._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) == 240
    pairs = 2 * 40 * 40
    assert 0 < moved < pairs


@pytest.mark.parametrize("doc", ["comment:1", "passage:1"])
def test_one_side_alone_finds_nothing(spark, doc):
    weights = spark.createDataFrame([(doc, "A", "t", 1.0)], "doc string, docket_id string, term string, w double")
    assert topics.closest_passages(weights, 3).collect() == []
