"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from docketframe.llm import ngram_join
from docketframe.llm.ngram_join import ParitySketches, link_similar_texts


def shingle_set(text, words):
    found = (text or "").encode().lower().split()
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1)))


def expected(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def variants(seed):
    """Made-up texts of many sizes with copies that differ in a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "One", "one two three", "one  two\tthree", "Ünder über ünder", "one two three four"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 12, 30, 80, 300]))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent", "volume"), [(4, 85, 1 << 20), (5, 80, 600)])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, words, percent, volume):
    monkeypatch.setattr(ngram_join, "PART_VOLUME", volume)
    rows = variants(words)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, part int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_texts(table, words, percent).collect()}
    assert found == expected(rows, words, percent)


def test_large_group_of_near_copies_and_its_neighbours(spark, monkeypatch):
    """Made-up texts: near copies of one text, near copies of a relative of it, and texts between."""
    monkeypatch.setattr(ngram_join, "PART_VOLUME", 4000)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for changed in [1] * 60 + [6] * 30 + [9] * 30:
        copy = list(base)
        for _ in range(changed):
            copy[rng.randrange(200)] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 4, 85)
    assert len({r.component_id for r in found}) > 1


def needed(bands):
    """Sketches that stay when the first in any common order are left out."""
    return np.concatenate([np.sort(band["keys"])[band["unneeded"] :] for band in bands])


def test_similar_sets_always_share_a_sketch_that_neither_leaves_out():
    rng, sketches = np.random.default_rng(1), ParitySketches(85)
    for _ in range(3000):
        size = int(rng.choice([1, 2, 5, 7, 13, 20, 40, 100, 500]))
        base = rng.integers(0, 1 << 63, size, np.uint64)
        removed, added = rng.integers(0, size // 7 + 1), rng.integers(0, size // 6 + 1)
        other = np.concatenate([base[removed:], rng.integers(0, 1 << 63, added, np.uint64)])
        if 100 * (size - removed) >= 85 * (size + added):
            assert np.intersect1d(needed(sketches.bands(np.unique(base))), needed(sketches.bands(np.unique(other)))).size


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (3, "A B c d e f"), (None, "alone here"), (None, None)]
    found = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]


def test_empty_table(spark):
    assert link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
