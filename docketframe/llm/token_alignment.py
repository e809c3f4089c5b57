"""Alignment of two tokenizers over a corpus, through inverted bitmaps of token pairs.

Both tokenizers split the same bytes. Where a token of one and a token of the other
overlap, they are linked. How often each pair of token ids is linked in the whole corpus
says how well the two match.

Documents are dealt to buckets. Within a bucket each pair has a compressed bitmap of the
documents that link it, and one for each binary digit of the further links that they hold
beyond the first. Counting set bits over all buckets gives each pair's documents and links.
The counts then go back along the bitmaps to the documents. A pair that every document
holds is one short row for each bucket, so no pair and no document fills a task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.llm.bpe import BYTE_LEVEL_PATTERN, byte_letters
from docketframe.operators.skew import checked_join
from docketframe.session import materialize

#: A bucket is closed at this many links or documents; places in it take 16 bits.
LINKS, DOCUMENTS = 1 << 22, 1 << 16
#: Text that is aligned at once, in characters.
CHARACTERS = 1 << 19
#: Ids have at most this many digits.
DIGITS = 7
SPACE_MARK = "▁"

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteTokens:
    """A byte-level tokenizer file in JSON. Its special tokens' strings are plain text."""

    def __init__(self, source: bytes) -> None:
        settings = json.loads(source)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {token["content"] for token in settings["added_tokens"]}
        vocabulary = {t: i for t, i in settings["model"]["vocab"].items() if t not in special}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.bytes = {i: token for token, i in ranks.items()}
        self.size = max(settings["model"]["vocab"].values()) + 1
        # Ids of this format are merge ranks, which is what the faster library takes.
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """A piece model, which puts a space before each text itself."""

    def __init__(self, source: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=source)
        self.size = self.model.get_piece_size()
        self.bytes = {i: self._bytes(i) for i in range(self.size)}

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns batches of texts and gathers their links in buckets."""

    def __init__(self, first: bytes, second: bytes, keep_groups: bool) -> None:
        self.sides = ByteTokens(first), PieceTokens(second)
        self.lengths = [np.array([len(side.bytes.get(i, b"")) for i in range(side.size)]) for side in self.sides]
        self.keep_groups = keep_groups
        self.bucket = TaskContext.get().partitionId() << 32
        self.links: list[np.ndarray] = []
        self.held = self.documents = 0

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Counts, groups and places of ``texts``; their links go to the open bucket."""
        spelled = [f" {text}".encode() if text else b"" for text in texts]
        ids = [side.encode([text or "" for text in texts]) for side in self.sides]
        for i, text in enumerate(spelled):
            if not text or any(b"".join([side.bytes[t] for t in of[i]]) != text for side, of in zip(self.sides, ids)):
                spelled[i] = b""
                for of in ids:
                    of[i] = []
        tokens = [np.fromiter((t for doc in of for t in doc), np.int64) for of in ids]
        # One run of bytes for all texts: both sides end where a text ends, so that no link crosses.
        ends = [np.cumsum(length[token]) for length, token in zip(self.lengths, tokens)]
        stops = np.union1d(*ends)
        at = [np.searchsorted(end, stops) for end in ends]
        both = np.ones(len(stops), bool)
        for end, place in zip(ends, at):
            both &= end[place] == stops if len(end) else False
        texts_end = np.cumsum([len(text) for text in spelled])
        owner = np.searchsorted(texts_end, stops)
        groups = self._groups(tokens, ends, stops[both], texts_end)
        place = self.documents + np.arange(len(texts))
        pair = tokens[0][at[0]] * self.sides[1].size + tokens[1][at[1]]
        self.links.append(pair << 16 | place[owner])
        self.held += len(stops)
        self.documents += len(texts)
        return {
            "n_a": [len(doc) for doc in ids[0]],
            "n_b": [len(doc) for doc in ids[1]],
            "n_groups": np.bincount(owner[both], minlength=len(texts)),
            "n_links": np.bincount(owner, minlength=len(texts)),
            "groups": groups if self.keep_groups else [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            "bucket": np.full(len(texts), self.bucket),
            "place": place,
        }

    def _groups(self, tokens: list[np.ndarray], ends: list[np.ndarray], cuts: np.ndarray, texts_end: np.ndarray) -> list[bytes]:
        """The groups of each text, ids in decimal: ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([np.searchsorted(cuts, end) * 2 + side for side, end in enumerate(ends)])
        order = np.argsort(group, kind="stable")
        last = np.concatenate([np.isin(end, cuts, assume_unique=True) for end in ends])[order]
        side = group[order] & 1
        letters = np.zeros((len(order), DIGITS + 1), np.uint8)
        letters[:, :DIGITS] = decimals(max(s.size for s in self.sides))[np.concatenate(tokens)[order]]
        letters[:, DIGITS] = np.where(last, np.where(side, ord(";"), ord("|")), ord(","))
        used = letters != 0
        written = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        owner = np.searchsorted(texts_end, np.concatenate(ends)[order])
        edges = written[np.searchsorted(owner, np.arange(len(texts_end) + 1))]
        text = letters[used].tobytes()
        return [text[start : max(end - 1, start)] for start, end in zip(edges, edges[1:])]

    def full(self) -> bool:
        return self.held >= LINKS or self.documents >= DOCUMENTS - 1

    def close_bucket(self) -> dict[str, list | np.ndarray | pa.Array]:
        """The bucket's bitmaps: plane 0 says which documents hold a pair, plane k > 0 which ones
        hold 2^(k-1) further links of it, as a binary digit of their number."""
        links, count = np.unique(np.concatenate(self.links) if self.links else np.empty(0, np.int64), return_counts=True)
        further, planes = count - 1, [links]
        while further.any():
            planes.append(links[further & 1 == 1])
            further = further >> 1
        keys = np.concatenate(planes)
        plane = np.repeat(np.arange(len(planes)), [len(p) for p in planes])
        pair, place = keys >> 16, keys & 0xFFFF
        starts = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(plane, prepend=-1))
        dense, bits = compressed(place, starts, self.documents)
        made = {"pair": pair[starts], "plane": plane[starts], "dense": dense, "bits": bits, "bucket": np.full(len(starts), self.bucket)}
        self.bucket, self.links, self.held, self.documents = self.bucket + 1, [], 0, 0
        return made


@lru_cache(maxsize=1)
def decimals(size: int) -> np.ndarray:
    """Decimal digits of all numbers below ``size``, zero bytes after them."""
    return np.array([str(i) for i in range(size)], f"S{DIGITS}").view(np.uint8).reshape(size, DIGITS)


def compressed(place: np.ndarray, starts: np.ndarray, documents: int) -> tuple[np.ndarray, pa.Array]:
    """Bitmaps of the runs of ``place`` that begin at ``starts``: all bits, or 16-bit places where that is shorter."""
    counts = np.diff(starts, append=len(place))
    width = documents // 16 + 1
    dense = counts > width
    sizes = np.where(dense, width, counts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    run = np.repeat(np.arange(len(starts)), counts)
    at = offsets[run] + np.where(dense[run], place >> 4, np.arange(len(place)) - starts[run])
    value = np.where(dense[run], 1 << (place & 15), place)
    # Bits of one word differ, so that their sum is all of them.
    words = np.bincount(at, value, minlength=offsets[-1]).astype("<u2")
    buffers = [None, pa.py_buffer((offsets * 2).astype(np.int32)), pa.py_buffer(words)]
    return dense, pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def places_of(dense: bool, bits: bytes) -> np.ndarray:
    words = np.frombuffer(bits, "<u2")
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")) if dense else words.astype(np.int64)


def aligned_texts(documents: DataFrame, first: bytes, second: bytes, keep_groups: bool) -> DataFrame:
    """One written row for each document, and the bitmaps of all buckets."""
    sources = documents.sparkSession.sparkContext.broadcast((first, second))
    counts = [(name, pa.int64()) for name in COUNTS]
    text = pa.struct([("doc_id", pa.int64()), *counts, ("groups", pa.string()), ("place", pa.int64())])
    bitmap = pa.struct([("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("bits", pa.binary())])
    schema = pa.schema([("bucket", pa.int64()), ("text", text), ("bitmap", bitmap)])

    def row_batch(columns: dict, kind: pa.StructType) -> pa.RecordBatch:
        parts = [pa.array(columns[field.name], field.type) for field in kind]
        made = pa.StructArray.from_arrays(parts, fields=list(kind))
        arrays = [pa.array(columns["bucket"]), *[made if kind == k else pa.nulls(len(made), k) for k in (text, bitmap)]]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*sources.value, keep_groups)
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            for start, end in few_characters(texts):
                if aligner.documents + end - start >= DOCUMENTS:
                    yield row_batch(aligner.close_bucket(), bitmap)
                yield row_batch({"doc_id": ids[start:end], **aligner.align(texts[start:end])}, text)
                if aligner.full():
                    yield row_batch(aligner.close_bucket(), bitmap)
        yield row_batch(aligner.close_bucket(), bitmap)

    longs = ", ".join(f"{name}: long" for name in ("doc_id", *COUNTS))
    rows = f"bucket long, text struct<{longs}, groups: string, place: long>, "
    rows += "bitmap struct<pair: long, plane: int, dense: boolean, bits: binary>"
    return materialize(documents.select("doc_id", "text").mapInArrow(align, rows), "aligned")


def few_characters(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of texts with few characters in all; a longer text is a run of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text or "") > CHARACTERS:
            yield start, i
            start, held = i, 0
        held += len(text or "")
    if texts:
        yield start, len(texts)


def bit_count(dense: Column, bits: Column) -> Column:
    return F.when(dense, F.bitmap_count(bits)).otherwise((F.octet_length(bits) / 2).cast("long"))


def pair_counts(bitmaps: DataFrame, second_size: int) -> DataFrame:
    """``documents`` and ``links`` of each pair, and whether no other pair of its second token has more links."""
    held = bit_count(F.col("dense"), F.col("bits"))
    weight = F.when(F.col("plane") == 0, F.lit(1).cast("long")).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = bitmaps.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, held)).alias("documents"), F.sum(held * weight).alias("links")
    )
    counts = materialize(counts.withColumn("second", F.col("pair") % second_size), "pairs")
    most = counts.groupBy("second").agg(F.max("links").alias("most"))
    return materialize(checked_join(counts, materialize(most, "most"), ["second"]).withColumn("best", F.col("links") == F.col("most")), "scores")


def align_tokenizers(
    documents: DataFrame, first: bytes, second: bytes, keep_groups: bool = False
) -> tuple[DataFrame, DataFrame]:
    """How each document's tokens align, and how often each pair of token ids is linked.

    ``first`` is the content of a byte-level tokenizer file, ``second`` that of a piece
    model. Each text is taken with a space before it. Null and empty texts, and those that
    a tokenizer does not spell byte for byte, have no tokens. ``documents`` holds ``doc_id``
    (null allowed) and ``text``; other columns are ignored, and repeated rows count as
    documents of their own.

    The first result has per row ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups`` between
    places where tokens of both end, ``n_links``, ``count_sum`` (the sum of its links'
    counts), ``n_best`` (links of pairs that are the most frequent of their second token) and
    ``groups``: the groups as text if ``keep_groups``, else their SHA-256, empty without
    tokens. The second has ``first`` and ``second`` ids, ``documents`` and ``links``.
    """
    size = PieceTokens(second).size
    aligned = aligned_texts(documents, first, second, keep_groups)
    texts = aligned.where("text is not null").select("bucket", "text.*")
    bitmaps = aligned.where("bitmap is not null").select("bucket", "bitmap.*")
    scores = pair_counts(bitmaps, size)
    scored = checked_join(bitmaps, scores.select("pair", "links", "best"), ["pair"])
    sums = scored.select("bucket", "plane", "dense", "bits", "links", "best").groupBy("bucket").applyInArrow(
        document_sums, "bucket long, place long, count_sum long, n_best long"
    )
    found = texts.join(sums, ["bucket", "place"], "left").select(
        "doc_id", *COUNTS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups"
    )
    first_id = F.floor(F.col("pair") / size).alias("first")
    return found, scores.select(first_id, "second", "documents", "links")


def document_sums(bitmaps: pa.Table) -> pa.Table:
    """Adds up, for each document of a bucket, the counts of its links."""
    sums, best = np.zeros((2, DOCUMENTS), np.int64)
    for batch in bitmaps.to_batches():
        rows = zip(*[batch.column(c).to_pylist() for c in ("plane", "dense", "bits", "links", "best")])
        for plane, dense, bits, links, is_best in rows:
            places = places_of(dense, bits)
            weight = 1 << max(plane - 1, 0)
            sums[places] += weight * links
            if is_best:
                best[places] += weight
    used = np.flatnonzero(sums)
    bucket = pa.array(np.full(len(used), bitmaps.column("bucket")[0].as_py()))
    return pa.table({"bucket": bucket, "place": used, "count_sum": sums[used], "n_best": best[used]})
