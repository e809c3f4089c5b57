"""Quality grades by ordinal regression on hashed text features.

One weight vector gives each text a score; ordered thresholds on the score separate
the grades (a cumulative link model with logistic link), so a text gets a probability
for each grade, an expected grade, and the chance to reach the grade that selection
asks for. Features are the hashed distinct words of the whole text and a few ranges of
its letter case, symbols, repetition and word length.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketframe.llm.bpe import Cache

SLOTS = 1 << 18
STYLE_SLOTS = 64
#: The model is fitted on at most this many rated documents, chosen by a hash of their id.
MAX_RATED = 20_000
FIT_STEPS = 200
STEP_SIZE = 0.05
PENALTY = 1e-4
#: Features carry weight when the mean grade of the documents that have them lies at
#: least this many standard errors from the overall mean.
MIN_SIGNAL = 4.0
NOT_UPPER = bytes(set(range(256)) - set(string.ascii_uppercase.encode()))
NOT_SYMBOL = bytes(set(range(256)) - set(b"!#$%&*+/<=>@[]^_{|}~"))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the highest, by row."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -50, 50)))


def _slot(word: str) -> int:
    plain = word.strip(string.punctuation).lower()
    return STYLE_SLOTS + zlib.crc32(plain.encode()) % (SLOTS - STYLE_SLOTS)


class Features:
    def __init__(self) -> None:
        self.slots = Cache(_slot)

    def of(self, text: str) -> np.ndarray:
        """Distinct feature slots of a text; none for a blank one."""
        words = text.split()
        if not words:
            return np.zeros(0, np.int64)
        distinct, data = set(words), text.encode()
        shares = (
            len(data.translate(None, NOT_UPPER)) / len(data),
            len(data.translate(None, NOT_SYMBOL)) / len(data),
            1 - len(distinct) / len(words),
            min(len(text) / len(words) / 20, 1),
        )
        style = [8 * i + int(7.99 * share**0.5) for i, share in enumerate(shares)]
        return np.unique(np.array([*style, *map(self.slots.__getitem__, distinct)], np.int64))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int) -> QualityModel:
    """Maximise the likelihood of the grades by full-batch Adam steps."""
    lengths = np.array([len(f) for f in features])
    slots, place, seen = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(features)), lengths)
    away = np.bincount(place, (grades - grades.mean())[rows]) / np.sqrt(seen)
    telling = np.abs(away) >= MIN_SIGNAL * max(grades.std(), 1e-9)
    place, rows = place[telling[place]], rows[telling[place]]
    shares = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / len(grades)
    shares = np.clip(shares, 1e-3, 1 - 1e-3)
    state = np.concatenate([np.zeros(len(slots)), np.log(shares / (1 - shares))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, FIT_STEPS + 1):
        weights, thresholds = state[: len(slots)], state[len(slots) :]
        scores = np.bincount(rows, weights[place], len(features))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        with np.errstate(over="ignore"):
            high, low = (1 / (1 + np.exp(scores - edges[grades + i])) for i in (1, 0))
        chance = np.maximum(high - low, 1e-9)
        by_score = (1 - high - low) / len(grades)
        by_edge = np.bincount(grades, low * (1 - low) / chance, n_grades + 1)
        by_edge -= np.bincount(grades + 1, high * (1 - high) / chance, n_grades + 1)
        slope = np.concatenate(
            [np.bincount(place, by_score[rows], len(slots)) + PENALTY * weights, by_edge[1:n_grades] / len(grades)]
        )
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state = state - STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        state[len(slots) :] = np.maximum.accumulate(state[len(slots) :])
    full = np.zeros(SLOTS, np.float32)
    full[slots] = np.where(telling, state[: len(slots)], 0)
    return QualityModel(full, state[len(slots) :])


def train_quality_model(documents: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> QualityModel:
    """Fit on documents with a grade from 0 (worst) to ``n_grades`` - 1.

    ``ratings`` holds ``doc_id`` and ``grade``; of several grades the lowest counts, nulls
    and grades out of range are ignored. At most ``max_rated`` ratings are used. Without
    any, the model gives every text the highest grade.
    """
    rated = ratings.where(F.col("grade").between(0, n_grades - 1)).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    rated = rated.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        made = Features()
        return texts.fillna("").map(lambda text: made.of(text).astype(np.int32).tobytes())

    found = documents.join(F.broadcast(rated), "doc_id").select("grade", features("text").alias("slots")).toArrow()
    if not found.num_rows:
        return QualityModel(np.zeros(SLOTS, np.float32), np.full(n_grades - 1, -50.0))
    slots = [np.frombuffer(row.as_py(), np.int32) for row in found.column("slots")]
    return fit_grades(slots, found.column("grade").to_numpy().astype(np.int64), n_grades)


def grade_documents(documents: DataFrame, model: QualityModel, wanted: int) -> DataFrame:
    """``documents`` with ``expected_grade``, ``chance`` of at least grade ``wanted``, and ``accepted``.

    A document is accepted when that chance is at least one half. Null and blank texts have
    no features and no use: they get grade 0 and are not accepted. Columns of these names
    are replaced; all rows and other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        made, weights = Features(), shared.value.weights
        slots = [made.of(text) for text in texts.fillna("")]
        above = shared.value.above(np.array([weights[s].sum(dtype=float) for s in slots]))
        above[[len(s) == 0 for s in slots]] = 0
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "chance": above[:, wanted - 1]})

    kept = documents.drop("expected_grade", "chance", "accepted")
    graded = kept.withColumn("_graded", grade("text"))
    return graded.select(*kept.columns, "_graded.*").withColumn("accepted", F.col("chance") >= 0.5)
