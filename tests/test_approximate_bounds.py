"""Approximate and pairwise comment jobs against exact brute-force answers,
within the error each job promises."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from docketframe.plans import entities, text
from docketframe.plans.comments import comment_table

TOKEN = re.compile(r"[A-Za-z0-9]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    rows = comment_table(spark, folder).select("id", "docket_id", "content", "submitter").collect()
    return folder, rows


def tokens(s):
    return [t.lower() for t in TOKEN.findall(s or "")]


def norm(s):
    return " ".join(s.lower().split()) if s is not None else None


def test_entities_are_the_connected_components_of_shared_keys(spark, sample):
    folder, rows = sample
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for r in rows:
        s = r.submitter
        if s.name is None and s.organization is None:
            continue
        parent[r.id] = r.id
        if s.name is not None and s.address.zip is not None:
            owners[("n", norm(s.name), s.address.zip[:5])].append(r.id)
        if s.organization is not None and s.address.line1 is not None:
            owners[("o", norm(s.organization), norm(s.address.line1))].append(r.id)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    got = {r.id: (r.entity_id, r.size) for r in entities.submitter_entities(spark, folder).collect()}
    assert got == want


def test_distinct_submitters_within_bounds(spark, sample):
    folder, rows = sample
    keys = defaultdict(set)
    for r in rows:
        if r.submitter.name is not None:
            keys[r.docket_id].add((r.submitter.name.lower().strip(), r.submitter.address.zip))
    got = {r.docket_id: r.submitters for r in text.distinct_submitters_approx(spark, folder).collect()}
    for docket, k in keys.items():
        true = len(k)
        allowed = 0.05 * true if true >= 1000 else max(0.1 * true, 3)
        assert abs(got[docket] - true) <= allowed


def test_length_quantiles_within_rank_bounds(spark, sample):
    folder, rows = sample
    lengths = defaultdict(list)
    for r in rows:
        if r.content is not None:
            lengths[r.docket_id].append(len(r.content))
    got = {r.docket_id: r for r in text.body_length_quantiles(spark, folder).collect()}
    assert set(got) == set(lengths)
    for docket, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[docket]
        assert row.comments == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks)


def test_frequent_terms_within_bounds(spark, sample):
    folder, rows = sample
    counts = Counter(t for r in rows for t in tokens(r.content))
    total = sum(counts.values())
    got = {r.term: r["count"] for r in text.frequent_terms_approx(spark, folder).collect()}
    for term, c in counts.items():
        if c >= 0.005 * total:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= 0.0025 * total
        assert abs(est - counts[term]) <= 0.01 * total
