"""Similar vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from docketframe.llm import embedding_dedup
from docketframe.llm.embedding_dedup import link_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def made_vectors():
    rng, rows = np.random.default_rng(3), []
    for group in range(120):
        centre = rng.normal(size=32)
        for _ in range(int(rng.integers(1, 7)) if group else 60):
            noisy = centre + rng.normal(size=32) * rng.choice([0, 0.1, 0.2])
            rows.append((noisy.astype(np.float32).tolist(), int(rng.integers(0, 2)) if group % 5 else 0))
    return rows


def all_pairs(rows, cosine):
    units = np.array([v for v, _ in rows], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([label for _, label in rows])
    linked = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
    return linked.sum(axis=1), component


@pytest.mark.parametrize("at_once", [1024, 8])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(embedding_dedup, "COMPARED_AT_ONCE", at_once)
    rows = made_vectors()
    links, component = all_pairs(rows, 0.93)
    table = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)], SCHEMA)
    found = sorted(link_similar_vectors(table).collect())
    assert [r.vec_id for r in found] == list(range(len(rows)))
    counted = np.array([r.n_links for r in found])
    assert (counted <= links).all() and counted.sum() >= 0.97 * links.sum() > 0
    assert np.mean([r.component_id == c for r, c in zip(found, component)]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(i, v, 1, None) for i, v in enumerate(odd * 2)] + [(50, [1.0, 2.0], None, None), (51, [1.0, 2.0], None, None)]
    rows += [(60, [1.0, 2.0], 1, None), (60, [1.0, 2.0], 1, None), (61, [2.0, 4.0], 1, None), (None, [1.0, 2.0], 1, None)]
    found = link_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    linked = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found if r.n_links)
    assert len(found) == len(rows) and linked == [(0, 3, 60), (60, 3, 60), (60, 3, 60), (61, 3, 60)]
    assert link_similar_vectors(spark.createDataFrame(rows[:12], SCHEMA)).where("n_links > 0 or not kept").count() == 0
    assert link_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("dims, shared", [(64, 0.0), (32, 0.0), (64, 0.5), (32, 0.5)])
def test_pairs_just_above_the_limit_are_found(spark, dims, shared):
    """``shared`` is the squared length of the vectors' common part."""
    rng, common = np.random.default_rng(5), np.eye(dims)[0] * np.sqrt(shared)
    first = rng.normal(size=(1500, dims)) * np.sqrt((1 - shared) / dims) + common
    first /= np.linalg.norm(first, axis=1)[:, None]
    away = rng.normal(size=first.shape)
    away -= (away * first).sum(axis=1)[:, None] * first
    away /= np.linalg.norm(away, axis=1)[:, None]
    cosine = rng.uniform(0.9301, 0.95, size=(len(first), 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * away
    rows = [(v.tolist(), 0) for v in np.vstack([first, second]).astype(np.float32)]
    units = np.array([v for v, _ in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    cosines = units @ units.T
    np.fill_diagonal(cosines, 0)
    links = (cosines >= 0.93).sum(axis=1)
    assert (cosines > 0.95).sum() < 0.01 * links.sum()
    found = link_similar_vectors(spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)], SCHEMA))
    counted = np.array([r.n_links for r in sorted(found.collect())])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum()
