"""The attachment catalogue and the text of cited sections, on made-up rows."""

from __future__ import annotations

import datetime as dt

from docketframe import schemas
from docketframe.plans.attachments import catalog_of
from docketframe.plans.sections import cited_passages_of, citations_of, current_sections_of

DAY = dt.datetime(2024, 1, 1)


def test_catalog_states_and_paths(spark):
    links = [("First", "h/a/f.pdf"), ("Again", "h/a/f.pdf"), ("Other", "h/b/f.pdf?v=1/2"), ("None", ""), ("Gone", "h/c")]
    comments = spark.createDataFrame(
        [("A-1", "A", links), ("A-2", "A", links[:1]), ("A-3", "A", [])],
        "id string, docket_id string, attachments array<struct<title:string,url:string>>",
    )
    tries = [(1, "h/a/f.pdf", "pdf", 10, 0), (2, "h/a/f.pdf", "txt", None, 1), (3, "h/a/f.pdf", "doc", 30, 1), (4, "h/a/f.pdf", None, None, 2), (5, "h/c", None, None, 0)]
    rows = [(i, url, "A-1", kind, size, None, None, DAY + dt.timedelta(days)) for i, url, kind, size, days in tries]
    files = spark.createDataFrame(rows, schemas.ATTACHMENT_FILES)
    found = catalog_of(comments, files).collect()
    assert {(r.id, r.url): (r.title, r.state, r.file_id, r.content_type, r.byte_size) for r in found} == {
        ("A-1", "h/a/f.pdf"): ("First", "fetched", 3, "doc", 30),
        ("A-2", "h/a/f.pdf"): ("First", "fetched", 3, "doc", 30),
        ("A-1", "h/b/f.pdf?v=1/2"): ("Other", "missing", None, None, None),
        ("A-1", "h/c"): ("Gone", "failed", None, None, None),
    }
    paths = {r.path for r in found}
    assert len(paths) == len(found) == 4 and all(r.path.startswith(f"A/{r.id}/") for r in found)
    assert paths == {r.path for r in catalog_of(comments, files).collect()}


def test_cited_text_is_the_section_or_its_paragraph(spark):
    body = "Intro\n\n(a) First.\n\n(b) Second.\n\n(a) Late twin."
    rows = [
        (1, "D", "§ 1.1", None, "Old", "Old text", 1, DAY),
        (2, "D", "§1.1", None, "New", body, 2, DAY),
        (3, "E", "§ 1.2", None, "Else", "Other docket", 1, DAY),
    ]
    sections = spark.createDataFrame(rows, schemas.RULE_SECTIONS)
    text = "See § 1.1, Section 1.1(a), §1.1(b), § 1.1(c) and CFR 1.2(a); again § 1.1."
    comments = spark.createDataFrame([("c", "D", text), ("d", "D", None)], "id string, docket_id string, content string")
    found = cited_passages_of(citations_of(comments, sections), current_sections_of(sections)).orderBy("pos").collect()
    assert [(r.pos, r.section, r.paragraph, r.heading, r.text) for r in found] == [
        (1, "1.1", None, "New", body),
        (2, "1.1", "a", "New", "(a) First."),
        (3, "1.1", "b", "New", "(b) Second."),
        (4, "1.1", "c", "New", None),
        (5, "1.2", "a", None, None),
        (6, "1.1", None, "New", body),
    ]
