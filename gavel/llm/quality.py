"""Quality scores learned from preference pairs (Bradley-Terry).

Every pair of a good and a bad document says that the first is preferred.
The weights minimise the logistic loss on the difference of their features;
the cut between good and bad is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gavel.llm.common import limit_batches

FEATURES = (
    "upper-case share of ASCII letters",
    "digits per character",
    "sentence punctuation per character",
    "other punctuation per character",
    "other punctuation per word",
    "line breaks per word",
    "mean word length",
    "words equal to the word before them",
    "repeated words",
    "repeated lines",
    "log of the number of words",
    "empty text",
)

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122))
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SENTENCE = np.isin(_CODES, list(b".,;:?'\"()-"))
_OTHER = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT & ~_SENTENCE
_CLASSES = np.stack([_UPPER, _LETTER, _DIGIT, _SENTENCE, _OTHER]).astype(np.float64)


def features(text: bytes | None) -> list[float]:
    """The ``FEATURES`` of one whole text in UTF-8; NULL counts as empty."""
    words = (text or b"").split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    lines = [line for line in text.split(b"\n") if line]
    upper, letters, digits, sentence, other = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    return [
        upper / max(letters, 1),
        _spread(digits / size),
        _spread(sentence / size),
        _spread(other / size),
        min(other / n, 4.0),
        _spread((len(lines) - 1) / n),
        min((size - n) / n, 40.0) / 10,
        _spread(sum(map(eq, words, words[1:])) / n),
        1 - len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n)) / 10,
        0.0,
    ]


def _spread(share: float) -> float:
    """Tell small shares apart: 0, 0.01 and 0.1 map to 0, 0.1 and 0.32."""
    return float(np.sqrt(share))


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """``features`` of a text column."""
    return pa.array([features(text.as_py()) for text in texts.cast(pa.binary())], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """``sigmoid(weights . features - offset)`` is the score; ``threshold`` is where good begins."""

    weights: tuple[float, ...]
    offset: float
    threshold: float

    def score(self) -> Callable[[str], Column]:
        """A column function: the score of a text column, from 0 to 1."""
        weights, offset = np.array(self.weights), self.offset

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            rows = np.array([features(text.as_py()) for text in texts.cast(pa.binary())]).reshape(-1, len(weights))
            return pa.array(1 / (1 + np.exp(offset - np.clip(rows @ weights, offset - 500, offset + 500))))

        return score


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled: int = 20_000,
    max_pairs: int = 200_000,
    threshold: float = 0.3,
    seed: int = 7,
) -> QualityModel:
    """Learn a model from labelled documents (1 good, 0 bad; other labels are ignored).

    The fit uses at most ``max_labelled`` labelled rows, chosen by a hash of
    their key, and ``max_pairs`` random pairs of them.  Scores are shifted so
    that ``threshold`` falls on the quantile of the labelled documents' scores
    that parts good from bad best, and scaled to fit the labels.  Without both kinds of label every text scores
    above the threshold.
    """
    limit_batches(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    known = known.orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_labelled)
    chosen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(known), "_key")
    rows = chosen.select("_label", text_features("_text").alias("x")).limit(2 * max_labelled).collect()
    x = np.array([row.x for row in rows]).reshape(-1, len(FEATURES))
    good = np.array([row._label == 1 for row in rows], dtype=bool)
    level = float(np.log(threshold / (1 - threshold)))
    if good.all() or not good.any():
        return QualityModel((0.0,) * len(FEATURES), -1.0 - level, threshold)
    order = np.lexsort([*x.T, good])
    x, good = x[order], good[order]
    draw = np.random.default_rng(seed)
    left = draw.choice(np.flatnonzero(good), max_pairs)
    right = draw.choice(np.flatnonzero(~good), max_pairs)
    weights = fit_pairs(x[left] - x[right])
    scores = x @ weights
    above = scores - np.quantile(scores, best_quantile(scores, good))
    slope = min((1, 2, 4, 8, 16), key=lambda k: np.logaddexp(0, np.where(good, -1, 1) * (k * above + level)).sum())
    weights *= slope
    return QualityModel(tuple(weights.tolist()), float((slope * (scores - above))[0]) - level, threshold)


def best_quantile(scores: np.ndarray, good: np.ndarray) -> float:
    """The quantile of ``scores`` that parts good from bad with the fewest errors; the middle one of equals."""
    ranked = good[np.argsort(scores, kind="stable")]
    errors = np.cumsum(ranked) + (~ranked).sum() - np.cumsum(~ranked)
    best = np.flatnonzero(errors == errors.min())
    return float((best[len(best) // 2] + 0.5) / max(len(scores) - 1, 1))


def fit_pairs(differences: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean of log(1 + exp(-w . d)) plus ``penalty`` |w|^2 / 2, by Newton steps."""
    weights = np.zeros(differences.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        gradient = penalty * weights - differences.T @ wrong / len(differences)
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
