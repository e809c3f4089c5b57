"""Word index over rule text: whole words, headings, odd queries, and what a search reads."""

from __future__ import annotations

import datetime as dt

import pytest

from docketframe import schemas
from docketframe.plans.rule_search import search_index, write_index

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    rows = [
        (1, "D", "§ 1.1", None, "Leak surveys", "(a) Survey each line yearly.\n\n(b) Repair leaks; report each LEAK.\n\n", 1, AT),
        (2, "D", "§ 1.2", None, "", "Leaks and surveys. Surveys!", 1, AT),
        (3, "D", "§1.2", None, "Old", "Leak survey", 0, AT),
        (4, "E", "§ 1.1", None, "Scope", "", 1, AT),
    ]
    folder = str(tmp_path_factory.mktemp("rules") / "index")
    write_index(spark.createDataFrame(rows, schemas.RULE_SECTIONS), folder, buckets=8)
    return folder


@pytest.mark.parametrize(
    ("query", "found"),
    [
        ("leak", [(1, 2, 1)]),
        ("Each, each REPORT", [(1, 2, 2)]),
        ("surveys each", [(1, 1, 1), (1, 2, 1)]),
        ("surveys", [(2, 1, 2)]),
        ("scope", []),
        ("leak nowhere", []),
        ("§ — ", []),
    ],
)
def test_passages_hold_all_words_and_one_in_their_text(spark, index, query, found):
    assert sorted((r.section_id, r.para_no, r.hits) for r in search_index(spark, index, query).collect()) == found


def test_a_search_reads_only_the_buckets_of_its_hits(spark, index):
    plan = search_index(spark, index, "repair")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(term" in plan or "EqualTo(term,repair)" in plan
    assert "dynamicpruning" in plan
