"""Toxicity scores: logistic regression over hashed word n-grams, fitted by FTRL-proximal steps.

Features of a text are its single words, neighbouring pairs and pairs with one
word between them; letters only, case ignored.  Each coordinate has its own
learning rate, and the L1 penalty leaves few weights other than zero, so the
model is small enough to send to every task whatever it was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackshape.llm import words

BITS = 20
REJECT_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights other than zero, by feature number in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: their number, then the text and the number of each feature, repeats included."""
    for block in words.blocks(texts, separators=words.NON_LETTERS):
        h = block.hashes()
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        rows, found = [row], [h]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            rows.append(row[gap:][same])
            found.append(words.mix(h[:-gap][same] * np.uint64(3) + h[gap:][same], gap))
        yield len(block.bounds) - 1, np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


class _Ftrl:
    """FTRL-proximal state: one coordinate for each feature and, last, the bias, which has no L1 penalty."""

    def __init__(self, alpha: float, beta: float, l2: float):
        self.alpha, self.beta, self.l2 = alpha, beta, l2
        self.z, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray, l1: float) -> np.ndarray:
        shrunk = np.sign(self.z[at]) * np.maximum(np.abs(self.z[at]) - l1 * (at < 1 << BITS), 0)
        return -shrunk / ((self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2)

    def learn(self, texts: list[np.ndarray], labels: list[int], passes: int, l1: float) -> None:
        for _ in range(passes):
            for at, label in zip(texts, labels, strict=True):
                w = self.weights(at, l1)
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                grown = self.squares[at] + slope * slope
                self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.alpha * w
                self.squares[at] = grown


def _rows(sample: Iterable[tuple[str, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """The label and the distinct features of each text, the bias last."""
    for part in batched(sample, 100):
        labels = iter([int(label) for _, label in part])
        for n, row, feature in _features(pa.array([text for text, _ in part], pa.large_string())):
            pairs = np.unique(row << BITS | feature)
            for at in np.split(pairs & ((1 << BITS) - 1), np.searchsorted(pairs >> BITS, np.arange(1, n))):
                yield next(labels), np.append(at, 1 << BITS)


def fit_toxicity(
    sample: Iterable[tuple[str, int]], passes: int = 6, alpha: float = 3.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.03
) -> ToxicityModel:
    """Fit on ``(text, 0 or 1)`` rows; each text counts a feature once.  The rows are gone through twice.  Without rows every score is a half."""
    # A step moves a coordinate by at most one, so rare ones never get past the L1 penalty and need no room.
    seen = np.zeros((1 << BITS) + 1, np.int32)
    for _, at in _rows(sample):
        seen[at] += 1
    often = passes * seen > l1
    often[-1] = True
    labels, texts = [], []
    for label, at in _rows(sample):
        labels.append(label)
        texts.append(at[often[at]].astype(np.int32))
    state = _Ftrl(alpha, beta, l2)
    state.learn(texts, labels, passes, l1)
    w = state.weights(np.arange((1 << BITS) + 1), l1)
    features = np.flatnonzero(w[:-1])
    return ToxicityModel(features, w[features], float(w[-1]))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic."""
    table = np.zeros(1 << BITS)
    table[model.features] = model.weights
    scores = [np.zeros(0)]
    for n, row, feature in _features(texts):
        known = table[feature] != 0
        pairs = np.unique(row[known] << BITS | feature[known])
        scores.append(np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], n) + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -35, 35)))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """A column from 0 to 1, higher for text that is likelier toxic; null and empty texts score as having no words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model), pa.float64())

    return score(text)
