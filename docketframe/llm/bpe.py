"""Byte-pair encoding and decoding of whole texts with a published merge list.

Encoding is a streaming transducer. Text is read piece by piece (the pieces are
what the tokenizer's split pattern matches; merges never cross them), and within
a piece a token is emitted as soon as no later character can change it. What a
later character can reach is bounded by the longest token that the merge list
makes: that length is the lookahead. A piece within the lookahead is merged at
once; a longer one, such as a run of a million letters, is encoded in constant
memory. Decoding runs token bytes through an incremental UTF-8 decoder.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary
column, the layout in which training files store them.

Null texts count as empty; an empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pieces of byte-level tokenizers that name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000
CACHED_LENGTH = 64
SEGMENT_CHARS = 1 << 20
DECODE_STEP = 1 << 16
#: A worker holds results of about this length as Python objects before it hands them on.
HELD_AT_ONCE = 1 << 20


def encode_text(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Packed token ids of ``text``, equal to those of the tokenizers library
    without added special tokens. ``tokenizer_path`` is a BPE file in that
    library's JSON format, read once here and sent to the executors (its size is
    that of the vocabulary)."""
    source = spark.sparkContext.broadcast(_read(tokenizer_path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = transducer_encoder(source.value)
        for texts in batches:
            yield from _in_parts(texts, lambda text: encoder.encode(text or ""), pa.binary())

    # Spark repeats a deterministic function for each expression that uses its result.
    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Text of packed token ids, special tokens included, equal to the library's
    ``decode(ids, skip_special_tokens=False)``."""
    source = spark.sparkContext.broadcast(_read(tokenizer_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(source.value)
        for packed in batches:
            yield from _in_parts(packed, decoder.decode, pa.string())

    return F.arrow_udf(decode, "string")(ids)


def _in_parts(values: pa.Array, convert: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """Each value converted, in order, in parts of about ``HELD_AT_ONCE`` however many values a batch holds."""
    made, held = [], 0
    for value in values:
        made.append(convert(value.as_py()))
        held += len(made[-1])
        if held >= HELD_AT_ONCE:
            yield pa.array(made, type=kind)
            made, held = [], 0
    yield pa.array(made, type=kind)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def transducer_encoder(source: str) -> TextEncoder:
    settings = json.loads(source)
    return TextEncoder(settings, MergeTransducer(settings["model"]).ids)


@lru_cache(maxsize=2)
def library_encoder(source: str) -> TextEncoder:
    """The same encoder with the tokenizers library merging each new piece."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(source).model
    return TextEncoder(json.loads(source), lambda piece: [token.id for token in model.tokenize(piece)])


@lru_cache(maxsize=2)
def _decoder(source: str) -> TokenDecoder:
    return TokenDecoder(json.loads(source))


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Cache(dict):
    """Results by word, started afresh when full, so memory stays bounded."""

    def __init__(self, make: Callable) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, word):
        made = self.make(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = made
        return made


class TextEncoder:
    """Splits normalised text into pieces and joins the ids of each."""

    def __init__(self, settings: dict, piece_ids: Callable[[str], list[int]]) -> None:
        steps = _steps(settings["normalizer"], "normalizers")
        self.compose = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        splits = [s for s in _steps(settings["pre_tokenizer"], "pretokenizers") if s["type"] == "Split"]
        self.drops_space = bool(splits)
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN)
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.piece_ids = piece_ids
        self.pieces = Cache(self._encode_piece)
        self.words = Cache(self._encode_word) if self.drops_space else self.pieces

    def encode(self, text: str) -> bytes:
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return b"".join(self.special[p] if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if not self.drops_space:
            return b"".join(self.pieces[m.group()] for m in self.pattern.finditer(self._normalise(text)))
        return b"".join(
            b"".join(map(self.words.__getitem__, _words(self._normalise(segment)))) for segment in _segments(text)
        )

    def _normalise(self, text: str) -> str:
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # Python alone lowers a final capital sigma by its context.
            text = text.replace("Σ", "σ").lower()
        return text

    def _encode_word(self, word: str) -> bytes:
        found = [m.group() for m in self.pattern.finditer(word)]
        return self.pieces[found[0]] if len(found) == 1 else b"".join([self.pieces[piece] for piece in found])

    def _encode_piece(self, piece: str) -> bytes:
        # Printable ASCII apart from the space stands for itself.
        plain = piece.isascii() and piece.isprintable() and " " not in piece
        ids = self.piece_ids(piece if plain else "".join(map(self.letters.__getitem__, piece.encode())))
        return struct.pack(f"<{len(ids)}I", *ids)


def _steps(part: dict | None, inner: str) -> list[dict]:
    if part is None:
        return []
    return part[inner] if part["type"] == "Sequence" else [part]


def _words(text: str) -> list[str]:
    """Runs without white space; str.split also splits at four control characters."""
    if re.search("[\x1c-\x1f]", text):
        return regex.findall(r"\S+", text)
    return text.split()


def _segments(text: str) -> Iterator[str]:
    """The text in stretches of bounded length that end before white space."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        space = re.compile(r"\s").search(text, start + SEGMENT_CHARS)
        if not space:
            break
        yield text[start : space.start()]
        start = space.start()
    yield text[start:] if start else text


class MergeTransducer:
    """Applies a merge list to one piece, emitting tokens once they are final."""

    def __init__(self, model: dict) -> None:
        self.vocabulary = model["vocab"]
        self.rank = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"] or ""
        #: A later letter can only change tokens that start within this many letters before it.
        self.lookahead = max(len((a + b).removesuffix(self.end)) for a, b in self.rank)
        self.follows: dict[tuple[str | None, str], bool] = {}

    def ids(self, piece: str) -> list[int]:
        tokens = self.merge([*piece[:-1], piece[-1] + self.end]) if len(piece) <= self.lookahead else self.stream(piece)
        return [self.vocabulary[token] for token in tokens]

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the pair that comes first in the merge list until none is left."""
        never = len(self.rank)
        ranks = [self.rank.get(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            # Only the pairs on both sides of the new symbol are new.
            del ranks[at]
            for left in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[left] = self.rank.get((symbols[left], symbols[left + 1]), never)
        return symbols

    def stream(self, piece: str) -> Iterator[str]:
        """Encode a piece of any length.

        The encoding of a prefix is that of a shorter prefix plus one token, so
        the last token of each prefix describes all of them. A later token starts
        at one of the last ``lookahead`` prefixes; what these have in common is
        final, is emitted and is forgotten.
        """
        last: dict[int, str | None] = {0: None}
        length: dict[int, int] = {}
        done = 0
        for at in range(1, len(piece) + 1):
            end = self.end if at == len(piece) else ""
            for size in range(min(self.lookahead, at), 0, -1):
                token = piece[at - size : at] + end
                if at - size in last and token in self.vocabulary and self._follows(last[at - size], token):
                    last[at], length[at] = token, size
                    break
            if at % (2 * self.lookahead) == 0 or at == len(piece):
                open_ends = {at} if at == len(piece) else set(range(at - self.lookahead + 1, at + 1))
                while len(open_ends) > 1:
                    latest = max(open_ends)
                    open_ends.remove(latest)
                    open_ends.add(latest - length[latest])
                final = open_ends.pop()
                tokens, back = [], final
                while back > done:
                    tokens.append(last[back])
                    back -= length[back]
                yield from reversed(tokens)
                done = final
                last = {k: v for k, v in last.items() if k >= final}
                length = {k: v for k, v in length.items() if k > final}

    def _follows(self, left: str | None, token: str) -> bool:
        """Whether the merge list leaves ``left`` and ``token`` as they are side by side."""
        key = (left, token)
        if key not in self.follows:
            if len(self.follows) >= CACHED_WORDS:
                self.follows.clear()
            letters = [*(left or ""), *token.removesuffix(self.end)] if self.end else [*(left or ""), *token]
            if self.end and token.endswith(self.end):
                letters[-1] += self.end
            self.follows[key] = self.merge(letters) == ([left, token] if left else [token])
        return self.follows[key]


class TokenDecoder:
    """Turns packed ids into text, a bounded number of tokens at a time."""

    def __init__(self, settings: dict) -> None:
        tokens = {i: token for token, i in settings["model"]["vocab"].items()}
        added = {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        if settings["decoder"]:
            values = {letter: byte for byte, letter in byte_letters().items()}
            table = {i: bytes(values[c] for c in t) for i, t in tokens.items() if i not in added}
            self.between = b""
        else:
            # Without a decoder, the library shows the tokens themselves with spaces between.
            table = {i: token.encode() for i, token in tokens.items()}
            self.between = b" "
        self.table = table | added

    def decode(self, packed: bytes) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(packed, dtype="<u4")
        parts = []
        for start in range(0, len(ids), DECODE_STEP):
            step = self.between.join(map(self.table.__getitem__, ids[start : start + DECODE_STEP].tolist()))
            parts.append(state.decode(self.between + step if start else step))
        return "".join(parts) + state.decode(b"", final=True)
