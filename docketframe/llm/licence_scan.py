"""Licence notices and mentions in texts, found through an index of their rarest words.

Each template, a notice or a short mention, is indexed under those of its words that the
fewest documents hold, each with its position in the template. Where a text holds an
indexed word, the difference of the two positions says where the template would begin; the
template's other words are then looked for at their places from there. A notice may differ
in some words but must hold its key phrases; a mention must match wholly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.functions.text import bound

#: What stands between words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The one letter outside ASCII that lower-casing turns into an ASCII letter, and a stand-in.
KELVIN, STAND_IN = "K", "ĸ"
#: Words of a notice that lead to it, so that it is found when some of them were changed.
ENTRIES = 4
#: Words before and after a notice's place in which its key phrases may lie.
SLACK = 20


@dataclass(frozen=True)
class Template:
    """Text that shows a licence. With ``key_phrases`` it is a notice, which may differ in
    other words; without, a mention."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return [word for word in re.split(BETWEEN, self.text.lower()) if word]


MENTIONS = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
)
NOTICES = (
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with the license",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("gnu general public license", "free software foundation"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one",
        ("mozilla public license",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("released into the public domain",),
    ),
)
TEMPLATES = MENTIONS + NOTICES


def text_words(text: Column) -> Column:
    """Runs of letters, digits and all characters outside ASCII, ASCII letters lowered; none in a null text."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(STAND_IN)))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def document_counts(documents: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """How many documents hold each word of the templates."""
    known = F.lit(sorted({word for t in templates for word in t.words}))
    held = documents.select(F.explode(F.array_intersect(known, text_words(F.col("text")))).alias("word"))
    # One row at most for each word of the templates.
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def rarest_words(templates: tuple[Template, ...], counts: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """For each indexed word, the templates it leads to and its positions there."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        rare = sorted(set(template.words), key=lambda word: (counts.get(word, 0), word))
        for word in rare[: ENTRIES if template.key_phrases else 1]:
            index.setdefault(word, []).extend((number, at) for at, w in enumerate(template.words) if w == word)
    return index


def find_licences(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, percent: int = 70) -> DataFrame:
    """``documents`` with ``n_words`` and ``licences`` in place of ``text``.

    ``licences`` holds each place where a template was found, in order: its ``template``
    (number in ``templates``), ``label``, ``start`` (words before it) and ``share`` (of its
    words that stand at their places). A mention's share is 1, a notice's at least
    ``percent`` / 100. Null, empty and blank texts have no words. Other columns stay,
    except for those called like a new one; repeated rows each get their findings.
    """
    index = rarest_words(templates, document_counts(documents, templates))
    entries = F.create_map(
        *[
            part
            for word, places in index.items()
            for part in (F.lit(word), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(at).alias("at")) for t, at in places]))
        ]
    )
    wanted = F.lit([t.words for t in templates])
    labels = F.lit([t.label for t in templates])
    least = F.lit([percent / 100 if t.key_phrases else 1.0 for t in templates])

    def found(words: Column) -> Column:
        met = F.filter(F.transform(words, lambda word, i: F.when(word.isin(*index), i)), lambda i: i.isNotNull())
        # Template and start as one number, as Spark removes repeated numbers faster than repeated structs.
        begins = F.flatten(
            F.transform(
                met,
                lambda i: F.transform(
                    F.element_at(entries, F.get(words, i)),
                    lambda entry: F.when(i >= entry["at"], F.shiftleft(entry["template"].cast("long"), 32) + i - entry["at"]),
                ),
            )
        )
        places = F.transform(F.array_compact(F.array_distinct(begins)), lambda begin: place(words, begin))
        return F.filter(places, lambda p: (p["share"] >= F.get(least, p["template"])) & has_key_phrases(words, p))

    def place(words: Column, begin: Column) -> Column:
        number, start = F.shiftright(begin, 32).cast("int"), begin.bitwiseAND(0xFFFFFFFF).cast("int")
        template = F.get(wanted, number)
        same = F.filter(F.transform(template, lambda word, k: word == F.get(words, start + k)), lambda equal: equal)
        share = F.size(same) / F.size(template)
        return F.struct(number.alias("template"), F.get(labels, number).alias("label"), start.alias("start"), share.alias("share"))

    def has_key_phrases(words: Column, p: Column) -> Column:
        holds = F.lit(True)
        for number, template in enumerate(templates):
            if template.key_phrases:
                first = F.greatest(p["start"] - SLACK, F.lit(0))
                near = F.concat(F.lit(" "), F.array_join(F.slice(words, first + 1, len(template.words) + 2 * SLACK), " "), F.lit(" "))
                all_held = F.lit(True)
                for phrase in template.key_phrases:
                    all_held = all_held & F.contains(near, F.lit(f" {phrase} "))
                holds = F.when(p["template"] == number, all_held).otherwise(holds)
        return holds

    scan = bound(
        text_words(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(found(words), lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), a["template"] - b["template"])).alias("licences"),
        ),
    )
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_words", "licences")]
    return documents.select(*others, scan.alias("licences")).select(*others, "licences.n_words", "licences.licences")
