"""Exact duplicate groups against a direct grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from docketframe.llm.exact_dedup import exact_duplicates


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def check(spark, rows, block_chars):
    table = spark.createDataFrame(rows, "doc_id long, text string, name string, kept string")
    found = exact_duplicates(table, block_chars).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(normalised(text).encode()).hexdigest()].append(doc_id)
    assert len(found) == len(rows)
    kept = defaultdict(list)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
        if r.kept:
            kept[r.text_sha256].append(r.doc_id)
    assert kept == {k: [min((i for i in v if i is not None), default=None)] for k, v in groups.items()}


def test_groups_match_direct_grouping(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\nb", "a\u00a0b", "long " * 300, "long " * 299 + "lonG ", "🙂" * 50]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(1, 40))) for _ in range(60)]
    rows = [(i, rng.choice(texts), "extra", None) for i in range(300)]
    rows += [(7, "twice", "x", None), (7, "twice", "x", None), (7, "other", "x", None), (None, "no id", "x", None), (None, "no id", "x", None)]
    check(spark, rows, block_chars=8)


def test_texts_that_share_blocks_in_another_order_differ(spark):
    a, b, c = "a" * 4, "b" * 4, "c" * 4
    rows = [(i, t, None, None) for i, t in enumerate([a + b + c, a + c + b, b + a + c, a + b, a + b, c + a + b, a + b + c])]
    check(spark, rows, block_chars=4)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
