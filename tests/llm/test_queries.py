"""The registered jobs over the sample tables, against direct computations in Python."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from docketframe.llm import queries


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, sample):
    return {r.doc_id: r.text or "" for r in queries.read_table(spark, sample, "documents").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(queries.tokenizer_path())
    encoded = library.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: e.ids for doc_id, e in zip(texts, encoded)}


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_digests(spark, sample, ids):
    library = Tokenizer.from_file(queries.tokenizer_path())
    found = queries.token_digests(spark, sample).collect()
    assert len(found) == len(ids)
    for r in found:
        want = ids[r.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(want), sha(pack(want)))
        assert r.decoded_sha256 == sha(library.decode(want, skip_special_tokens=False))


def test_packed_pieces(spark, sample, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_pieces(spark, sample).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, want in ids.items():
        at = 0
        for p in sorted(pieces.pop(doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(want) + 1)
            assert p.ids_crc32 == zlib.crc32(pack([*want, 1][at : at + p.length]))
            at += p.length
        assert at == len(want) + 1
    assert not pieces
    used = [sum(p.length for p in s) for s in sequences.values()]
    padding = sum(0 if n & (n - 1) == 0 else queries.SEQUENCE_TOKENS - n for n in used)
    assert max(used) <= queries.SEQUENCE_TOKENS and padding < 0.01 * sum(used)


def test_duplicate_documents(spark, sample, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[sha(re.sub(r"[\x20\x09-\x0D]+", " ", text))].append(doc_id)
    found = queries.duplicate_documents(spark, sample).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.doc_id in ids and (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), r.doc_id == min(ids))


def test_document_secrets(spark, sample, texts):
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    found = queries.document_secrets(spark, sample).collect()
    assert len(found) == len(texts) and any(r.n_assign for r in found) and any(r.n_hex for r in found)
    for r in found:
        text = texts[r.doc_id]
        base = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 8]
        base += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        base += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = [s for *_, s in sorted(base)]
        assert r.base_sha256 == sha(",".join(listed))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in listed) for k in queries.BASE_SECRETS]
        assert set(listed) <= set(r.spans.split(","))


def test_url_verdicts(spark, sample):
    found = queries.url_verdicts(spark, sample).collect()
    urls = {r.page_id: r.url for r in queries.read_table(spark, sample, "pages").collect()}
    assert len(found) == len(urls)
    for r in found:
        rest = urls[r.page_id].split("://", 1)[1]
        assert r.host == re.split("[/?#]", rest)[0].lower()
        assert r.rule is None or r.verdict == queries.URL_RULES[r.rule]
        assert r.rule is not None or not r.host.endswith(".net")
        assert r.verdict == "allow" or r.rule or r.bad_at_least > 0.5
