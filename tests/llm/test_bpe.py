"""Encoding and decoding must equal the tokenizers library on any text."""

from __future__ import annotations

import os
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketframe.llm import bpe
from docketframe.llm.bpe import HELD_AT_ONCE, _in_parts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Made-up texts with odd characters, runs and token-like strings.
TEXTS = [
    "", " ", "\n\t ", "Hello there, it's 2024!", "ΑΣ ΣΑΣ. Σ", "été été", "a\x1cb\x1f c\x85d e f",
    "x<|endoftext|>y <|startoftext|>", "don't we'll 'S I'M", "你好,世界 🙂🙃", "İstanbul ǅ ŒUVRE", "...!!! --- ??", "\x00\x01 null",
    "a" * 700, "ab" * 500 + "c", "the" * 400, "thththe" * 99 + " end", "é" * 300,
]


@pytest.fixture(scope="module", params=FILES)
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def unpack(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_encoding_and_decoding_equal_the_library(path):
    library = Tokenizer.from_file(path)
    source = bpe._read(path)
    rng = random.Random(1)
    runs = ["".join(rng.choices("aeinorstth", k=rng.randrange(30, 400))) for _ in range(60)]
    for text in [*TEXTS, *runs]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert unpack(bpe.transducer_encoder(source).encode(text)) == ids, text[:40]
        assert bpe._decoder(source).decode(struct.pack(f"<{len(ids)}I", *ids)) == library.decode(ids, skip_special_tokens=False)
    if "word" in path:
        for text in TEXTS:
            assert unpack(bpe.library_encoder(source).encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_long_text_is_read_in_segments(path, monkeypatch):
    monkeypatch.setattr(bpe, "SEGMENT_CHARS", 50)
    monkeypatch.setattr(bpe, "DECODE_STEP", 7)
    library = Tokenizer.from_file(path)
    text = "Some wörds, and\n\nmore of them. 🙂 " * 40
    packed = bpe.transducer_encoder(bpe._read(path)).encode(text)
    assert unpack(packed) == library.encode(text, add_special_tokens=False).ids
    assert bpe._decoder(bpe._read(path)).decode(packed) == library.decode(unpack(packed), skip_special_tokens=False)


def test_columns_keep_every_row(spark, path):
    rows = spark.createDataFrame([(1, "Hi there"), (1, "Hi there"), (2, None), (3, "")], "doc_id long, text string")
    ids = bpe.encode_text(spark, F.col("text"), path)
    out = rows.withColumn("ids", ids).withColumn("back", bpe.decode_ids(spark, F.col("ids"), path)).collect()
    assert len(out) == 4 and [len(r.ids) > 0 for r in sorted(out, key=lambda r: r.doc_id)] == [True, True, False, False]
    assert all(r.back == "" for r in out if r.doc_id > 1)


def test_empty_table(spark, path):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert rows.withColumn("ids", bpe.encode_text(spark, F.col("text"), path)).collect() == []


def test_a_batch_is_handed_on_in_parts():
    """A worker holds a bounded part of a batch's results, whose order stays."""
    texts = pa.array([str(i) * 1000 for i in range(10)] * 300)
    parts = list(_in_parts(texts, str.upper, pa.string()))
    assert len(parts) > 1 and max(part.nbytes for part in parts) < HELD_AT_ONCE + 20_000
    assert [text for part in parts for text in part.to_pylist()] == texts.to_pylist()
    assert [len(part) for part in _in_parts(texts[:0], str.upper, pa.string())] == [0]


def test_merging_looks_up_only_new_pairs():
    """Each merge makes two new pairs at most, however long the word is."""

    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    merges = [["a", "a"], ["aa", "aa"], ["aaaa", "aaaa"]]
    transducer = bpe.MergeTransducer({"vocab": {}, "merges": merges, "end_of_word_suffix": None})
    transducer.rank = Counted(transducer.rank)
    assert transducer.merge(["a"] * 32) == ["a" * 8] * 4
    assert transducer.rank.lookups <= 31 + 2 * 28
