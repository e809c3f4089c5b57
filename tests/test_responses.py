"""Review rows for answering comments, on made-up comments and rule text."""

from __future__ import annotations

import datetime as dt

from docketframe import schemas
from docketframe.plans.responses import response_drafts_of

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RULE = "(a) Survey pipelines yearly.\n\n(b) Repair valves."


def test_each_comment_has_one_row_with_all_that_bears_on_it(spark):
    sections = spark.createDataFrame(
        [(1, "D", "§ 1.1", None, "Surveys", RULE, 1, AT), (2, "D", "§ 1.2", None, "Records", "Keep logs.", 1, AT)],
        schemas.RULE_SECTIONS,
    )
    asks = "Please drop § 1.1(b). I like § 1.1 and § 1.1(b), not § 9.9. You must listen!"
    comments = spark.createDataFrame(
        [("A", "D", asks), ("B", "D", None), ("C", "E", "Valves!"), ("E", "D", "valves"), ("F", "D", "")],
        "id string, docket_id string, content string",
    )
    found = {r.id: r for r in response_drafts_of(comments, sections).collect()}
    assert sorted(found) == ["A", "B", "C", "E", "F"] and found["A"].content == asks
    assert found["A"].requests == ["Please drop § 1.1(b).", "You must listen!"]
    assert [tuple(c) for c in found["A"].cited] == [("1.1", "b", "(b) Repair valves."), ("1.1", None, RULE)]
    assert [tuple(m) for m in found["E"].matches] == [(1, "1.1", "Surveys", RULE)]
    assert [(found[i].group_id, found[i].group_size) for i in "ABCE"] == [(None, 1), (None, 1), ("C", 2), ("C", 2)]
    for empty in (found["B"], found["F"]):
        assert (empty.requests, empty.cited, empty.matches) == ([], [], [])
