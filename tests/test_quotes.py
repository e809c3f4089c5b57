"""Quotes against a comparison of every pair of places, on made-up texts."""

from __future__ import annotations

import datetime as dt
import random

from docketframe.plans.quotes import letter_tokens, quotes_of

N = 3


def direct(text, section):
    """Common runs of at least N words that cannot be extended, as (pos, section_pos, words)."""
    found = set()
    for i in range(len(text)):
        for j in range(len(section)):
            if i and j and text[i - 1] == section[j - 1]:
                continue
            k = 0
            while i + k < len(text) and j + k < len(section) and text[i + k] == section[j + k]:
                k += 1
            if k >= N:
                found.add((i + 1, j + 1, k, " ".join(text[i : i + k])))
    return found


def test_quotes_equal_a_direct_comparison(spark):
    pick = random.Random(2)

    def words(k):
        return pick.choices(["may", "shall", "file", "a"], k=k)

    texts = [(f"c{i}", source, f"D{i % 2}", words(pick.randint(0, 25))) for i in range(12) for source in ("body", "letter")]
    sections = [(i, f"D{i % 3}", words(pick.randint(0, 25))) for i in range(8)]
    texts.append(("c99", "body", "D0", []))
    wanted = {
        (c, source, section_id, docket, *quote)
        for c, source, docket, text in texts
        for section_id, of, section in sections
        if of == docket
        for quote in direct(text, section)
    }
    found = quotes_of(
        spark.createDataFrame(texts, "id string, source string, docket_id string, tokens array<string>"),
        spark.createDataFrame(sections, "section_id long, docket_id string, tokens array<string>"),
        N,
    ).collect()
    assert len(found) == len(wanted) > 50
    assert {(r.id, r.source, r.section_id, r.docket_id, r.pos, r.section_pos, r.words, r["quote"]) for r in found} == wanted


def test_letters_read_on_across_pages(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        (1, "c", 10, "last", day),
        (2, "c", 2, "old scan", day),
        (3, "c", 2, "New\nscan, no", day + dt.timedelta(1)),
        (4, "c", 2, None, day + dt.timedelta(2)),
        (5, "c", 1, "First pa-", day),
        (6, "c", 1, "First page's", day),
        (7, "d", 1, None, day),
    ]
    pages = spark.createDataFrame(rows, "page_id long, comment_id string, page_no int, text string, scanned_at timestamp")
    assert [tuple(r) for r in letter_tokens(pages).collect()] == [("c", ["first", "page", "s", "new", "scan", "no", "last"])]
