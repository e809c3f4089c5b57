"""Packing: no id is lost or moved, cuts are the cheapest, padding is small."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from docketframe.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cheapest(places, penalties, size):
    """Least cost of closing a sequence at each place, by trying every predecessor."""
    cost = {0: 0}
    for i in range(1, len(places)):
        cost[i] = penalties[i] + min(
            cost[j] + size - places[i] + places[j] for j in range(i) if places[i] - places[j] <= size
        )
    return cost


def test_cuts_cost_no_more_than_the_best_of_all():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.choice([10, 40])
        places = [0]
        while len(places) < 40:
            places.append(places[-1] + rng.randint(1, 9))
        penalties = [rng.choice([0, 3, 9]) for _ in places]
        cuts = packing.best_cuts(places, penalties, size)
        cost = cheapest(places, penalties, size)
        at = [places.index(c) for c in cuts]
        assert all(b - a <= size for a, b in zip(cuts, [*cuts[1:], places[-1]]))
        paid = sum(size - (places[b] - places[a]) + penalties[b] for a, b in zip(at, at[1:]))
        assert paid == cost[at[-1]]
        assert paid + cuts[-1] == min(c + places[i] for i, c in cost.items() if places[i] >= places[-1] - size)


def test_every_id_is_packed_once(spark, path, monkeypatch):
    rng = random.Random(4)
    words = ["the", "cat", "sat.", "on", "a", "mat!", "über", "x1"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 900))) for _ in range(60)]
    texts += [None, "", "word " * 5000, texts[0], "🙂" * 700]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "no id", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string").coalesce(1)
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(table, path, size=256).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4
        by_sequence[p.sequence_id].append(p)
        by_doc[p.doc_id].append(p)
    padding = total = 0
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
        padding, total = padding + (0 if at & (at - 1) == 0 else 256 - at), total + at
    assert padding < 0.05 * total
    for doc_id, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        if doc_id == 3:  # stored twice, so its pieces mix
            continue
        found = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in found]).tolist() == want
        assert {p.doc_tokens for p in found} == {len(want)}
    assert sum(p.length for p in by_doc[3]) == 2 * by_doc[3][0].doc_tokens


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
