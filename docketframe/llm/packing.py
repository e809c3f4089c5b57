"""Packing of tokenised documents into sequences of one length.

Documents keep their stored order. Each task lays its documents end to end and
chooses where sequences end, by dynamic programming over the places where a cut
does little harm: document ends cost nothing, sentence ends a little, and places
inside very long sentences more. The cost of a cut is its penalty plus the padding
of the sequence it closes, both in tokens; the best predecessor within one sequence
length comes from a monotone queue, so the work is linear in the cuts considered.

A task solves about a million tokens at a time and carries the open sequence over,
so memory is bounded and no shuffle is needed. Sequences never span tasks. What a
task has left at its end is closed with padding or, where that loses less, cut into
lengths that are powers of two, which need none.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketframe.llm.bpe import _read, byte_letters, library_encoder

SENTENCE_PENALTY = 8
INNER_PENALTY = 24
#: Inside sentences longer than this, cuts are considered every INNER_STEP tokens.
LONG_SENTENCE = 32
INNER_STEP = 8
TOKENS_AT_ONCE = 1 << 20
SENTENCE_ENDS = ".!?。！？"
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document within a sequence of at most ``size`` tokens.

    ``documents`` holds ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of ``end_id`` alone, which closes every document. Rows
    that repeat are packed as documents of their own. Columns: ``start`` is the
    number of the document's ids before the piece, ``ids`` the packed ids,
    ``doc_tokens`` the document's length and ``offset`` the place in the sequence.
    """
    source = documents.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(source.value, size, end_id, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(doc_id, text or "")
                if packer.total >= TOKENS_AT_ONCE:
                    yield packer.flush()
        yield packer.flush(last=True)

    # An id may be null; pandas would turn the others into floats.
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(pack, SCHEMA.replace("doc_id long", "doc_id string")).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


class Packer:
    """The documents of one task that are not yet in a closed sequence."""

    def __init__(self, source: str, size: int, end_id: int, first_sequence: int) -> None:
        self.encoder, self.ends_sentence = library_encoder(source), _sentence_end_table(source)
        self.size, self.end, self.sequence = size, np.array([end_id], "<u4").tobytes(), first_sequence
        self.open: list[tuple[str | None, int, np.ndarray, int]] = []
        self.total = 0

    def add(self, doc_id: str | None, text: str) -> None:
        ids = np.frombuffer(self.encoder.encode(text) + self.end, "<u4")
        self.open.append((doc_id, 0, ids, len(ids)))
        self.total += len(ids)

    def flush(self, last: bool = False) -> pd.DataFrame:
        cuts = self._cuts()
        if last and self.total > cuts[-1]:
            cuts += [cuts[-1] + part for part in np.cumsum(tail_lengths(self.total - cuts[-1], self.size)).tolist()]
        rows, queue, at = [], deque(self.open), 0
        for cut in cuts[1:]:
            begin = at
            while at < cut:
                doc_id, start, ids, doc_tokens = queue.popleft()
                taken = min(len(ids), cut - at)
                rows.append((doc_id, start, taken, ids[:taken].tobytes(), doc_tokens, self.sequence, at - begin))
                if taken < len(ids):
                    queue.appendleft((doc_id, start + taken, ids[taken:], doc_tokens))
                at += taken
            self.sequence += 1
        self.open, self.total = list(queue), self.total - at
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def _cuts(self) -> list[int]:
        if not self.open:
            return [0]
        tokens = np.concatenate([ids for _, _, ids, _ in self.open])
        penalty = np.full(len(tokens) + 1, -1, np.int16)
        penalty[1:][self.ends_sentence[tokens]] = SENTENCE_PENALTY
        penalty[np.cumsum([0] + [len(ids) for _, _, ids, _ in self.open])] = 0
        places = np.flatnonzero(penalty >= 0)
        for i in np.flatnonzero(np.diff(places) > LONG_SENTENCE):
            penalty[places[i] + INNER_STEP : places[i + 1] : INNER_STEP] = INNER_PENALTY
        places = np.flatnonzero(penalty >= 0)
        return best_cuts(places.tolist(), penalty[places].tolist(), self.size)


def best_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """Ends of the closed sequences, from 0, that cost least in padding and penalties.

    ``places`` ascend from 0 with gaps of at most ``size``. What follows the last cut
    fits one sequence and stays open. A sequence from place j to place i costs
    size - (i - j) + penalty(i), so the best j has the smallest cost(j) + j.
    """
    worth, back = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0]] < place - size:
            queue.popleft()
        back[i] = queue[0]
        worth[i] = value = worth[queue[0]] + size + penalties[i]
        while queue and worth[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    while places[queue[0]] < places[-1] - size:
        queue.popleft()
    at, cuts = queue[0], []
    while at:
        cuts.append(places[at])
        at = back[at]
    return [0, *reversed(cuts)]


def tail_lengths(left: int, size: int) -> list[int]:
    """Lengths of the last sequences: one with padding, or powers of two without."""
    powers = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    return powers if (len(powers) - 1) * INNER_PENALTY < size - left else [left]


@lru_cache(maxsize=2)
def _sentence_end_table(source: str) -> np.ndarray:
    """For each token id, whether a sentence ends after it."""
    settings = json.loads(source)
    vocabulary, word_end = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"] or ""
    letters = byte_letters()
    ends = tuple("".join(letters[b] for b in mark.encode()) + word_end for mark in SENTENCE_ENDS)
    table = np.zeros(max([*vocabulary.values(), *(t["id"] for t in settings["added_tokens"])]) + 1, bool)
    table[[i for token, i in vocabulary.items() if token.endswith(ends)]] = True
    return table
