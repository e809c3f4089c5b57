"""Licence mentions against a word-by-word search, and notices with changed words. The texts are made up."""

from __future__ import annotations

import random
import re

from docketframe.llm.licence_scan import MENTIONS, NOTICES, TEMPLATES, find_licences


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def mentions(words):
    found = []
    for number, template in enumerate(MENTIONS):
        n = len(template.words)
        found += [(at, number) for at in range(len(words) - n + 1) if words[at : at + n] == template.words]
    return sorted(found)


def found(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in find_licences(frame).collect()}


def test_every_mention_is_found(spark):
    pick = random.Random(3)
    pieces = ["CC-BY", "cc by nc", "MIT License", "mit", "license", "Gnu General  Public\nLicense", "Apache_License", "by", "Über", "İx", "Kx", "mit licenseÉ"]
    texts = [" ".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(80)]
    texts += [None, "", " .. ", "MIT License", "MIT License", "x " * 30_000 + "MIT LICENSE " * 3_000]
    rows = found(spark, texts)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        assert rows[doc_id].n_words == len(words)
        assert [(p.start, p.template) for p in rows[doc_id].licences if p.template < len(MENTIONS)] == mentions(words)


def test_the_kelvin_sign_is_no_k(spark):
    rows = found(spark, ["gnu GPL: Kelvin K", "K license", "k license"])
    assert [rows[i].n_words for i in range(3)] == [4, 2, 2]


def test_notices_may_differ_in_words_but_not_in_key_phrases(spark):
    notice = next(t for t in NOTICES if t.label == "mit")
    changed = notice.text.replace("person obtaining a copy", "party getting one copy")
    assert changed != notice.text
    texts = [notice.text, f"Copyright. {changed}, and more", notice.text.replace("free of charge", "for a fee"), notice.text[60:]]
    labels = [[(TEMPLATES[p.template].label, p.share) for p in row.licences] for _, row in sorted(found(spark, texts).items())]
    assert labels[0] == [("mit", 1.0)]
    assert labels[1][0][0] == "mit" and 0.7 <= labels[1][0][1] < 1
    assert labels[2:] == [[], []]


def test_other_columns_stay_and_an_empty_table_is_fine(spark):
    frame = spark.createDataFrame([(1, "MIT license", 7, "b"), (1, None, 8, None)], "id long, text string, n_words long, `a.b` string")
    rows = find_licences(frame).orderBy("n_words").collect()
    assert [(r.id, r["a.b"], r.n_words, len(r.licences)) for r in rows] == [(1, None, 0, 0), (1, "b", 2, 1)]
    assert find_licences(frame.limit(0)).count() == 0
