"""Alignment of two tokenizers against a token-by-token walk. Most texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from docketframe.llm import queries, token_alignment
from docketframe.llm.bpe import byte_letters
from docketframe.llm.token_alignment import Aligner, align_tokenizers, compressed, places_of

NAMES = queries.ALIGNED_TOKENIZERS


@pytest.fixture(scope="module")
def files():
    return [queries.read_tokenizer(name) for name in NAMES]


@pytest.fixture(scope="module")
def spell(files):
    """The ids and bytes of a text's tokens by the two tokenizers' own libraries."""
    first = Tokenizer.from_str(files[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte_of = {letter: byte for byte, letter in byte_letters().items()}

    def spelled(text):
        a = first.encode(f" {text}", add_special_tokens=False)
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        return [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)], b

    return spelled


def walk(a, b):
    """Links and groups of two tokenisations of the same bytes."""
    spans = []
    for side in (a, b):
        at, placed = 0, []
        for token, spelled in side:
            placed.append((at, at + len(spelled), token))
            at += len(spelled)
        spans.append(placed)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups = [
        "|".join(",".join(str(t) for start, _, t in side if low <= start < high) for side in spans)
        for low, high in zip([0, *cuts], cuts)
    ]
    return links, ";".join(groups)


def expected(texts, spell):
    links, groups = {}, {}
    for key, text in texts.items():
        a, b = spell(text or "")
        spelled = text and all(b"".join(s for _, s in side) == f" {text}".encode() for side in (a, b))
        links[key], groups[key] = walk(a, b) if spelled else ([], "")
        links[key] = len(a) * bool(spelled), len(b) * bool(spelled), links[key]
    counts = Counter(link for _, _, found in links.values() for link in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = {
        key: (n_a, n_b, groups[key].count("|"), len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found), groups[key])
        for key, (n_a, n_b, found) in links.items()
    }
    return rows, dict(counts)


ODD = [None, "", " ", "  two  spaces ", "<|endoftext|> and </s>", "tab\tand\nline", "Ünïcode 北京 🙂🙂", "é", "▁ mark", "\x00", "same", "same", "a" * 500]


def check(spark, texts, files, spell):
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found, pairs = align_tokenizers(frame, *files, keep_groups=True)
    rows, counts = expected(texts, spell)
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == rows
    assert {(r.first, r.second): r.links for r in pairs.collect()} == counts


def test_odd_texts(spark, files, spell):
    check(spark, dict(enumerate(ODD)), files, spell)


def test_frequent_pairs_over_many_documents(spark, files, spell):
    words = ["the", "internationalisation", "of", "x1", "señor", "the the the the the"]
    check(spark, {i: " ".join(words[j % 6] for j in range(i, i + i % 9)) for i in range(300)}, files, spell)


def test_an_empty_table(spark, files):
    found, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string, pair long"), *files)
    assert found.count() == 0 and pairs.count() == 0


def test_buckets_close_at_their_limits(monkeypatch, files):
    monkeypatch.setattr(token_alignment.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 2})())
    monkeypatch.setattr(token_alignment, "LINKS", 5)
    aligner = Aligner(*files, keep_groups=True)
    assert not aligner.full()
    aligner.align(["one two three four five six"])
    assert aligner.full()
    bitmaps = aligner.close_bucket()
    assert len(bitmaps["pair"]) >= 6 and not aligner.full() and aligner.bucket == (2 << 32) + 1


def test_bitmaps_of_either_form_give_back_their_places():
    runs = [[0], [3, 17, 18, 4000], list(range(0, 4001, 3)), [4000]]
    starts = np.cumsum([0, *map(len, runs)])[:-1]
    dense, bits = compressed(np.concatenate(runs), starts, 4001)
    assert dense.tolist() == [False, False, True, False]
    assert [places_of(d, b.as_py()).tolist() for d, b in zip(dense, bits)] == runs
