"""Quality scores from subword embeddings: averaged vectors of word pieces under a softmax.

A text's features are its words and its runs of three to five bytes, as
written.  Each has a learned vector in a hashed table; their average goes
through a softmax over the two labels.  Vectors and output weights are trained
together by stochastic gradient descent.  As averaging is linear, the fitted
model needs one number for each table row, so every task gets a small table.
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

BITS = 17
PIECE_BYTES = (3, 4, 5)
ACCEPT_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """What each table row adds to the difference of the two outputs, and that of a text without features."""

    table: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Per block of texts and kind of feature: the features, and where those of each text begin and end."""
    for block in words.blocks(texts, fold_case=False):
        kinds = [(block.hashes(), block.bounds[:-1], block.bounds[1:])]
        for size in PIECE_BYTES:
            starts = np.arange(max(0, len(block.data) - size + 1))
            ends = np.minimum(np.maximum(block.rows[1:] - size + 1, block.rows[:-1]), len(starts))
            kinds.append((block.byte_hash(starts, starts + size), np.minimum(block.rows[:-1], len(starts)), ends))
        yield [((h >> np.uint64(64 - BITS)).astype(np.int32), first, last) for h, first, last in kinds]


def fit_quality(sample: Iterable[tuple[str, int]], size: int = 8, passes: int = 5, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Fit on ``(text, 0 or 1)`` rows.  Without rows every score is a half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    texts, labels = [], []
    for part in batched(sample, 500):
        labels += [int(label) for _, label in part]
        for kinds in _features(pa.array([text for text, _ in part], pa.large_string())):
            for i in range(len(kinds[0][1])):
                found, counts = np.unique(np.concatenate([f[first[i] : last[i]] for f, first, last in kinds]), return_counts=True)
                texts.append((found, np.float32(max(counts.sum(), 1)), counts.astype(np.min_scalar_type(int(counts.max(initial=0))))))
    steps, step = max(1, passes * len(texts)), 0
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            found, total, counts = texts[i]
            share = counts / total
            mean = share @ vectors[found]
            logits = mean @ output + bias
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            now = rate * (1 - step / steps)
            back = output @ slope
            output -= now * np.outer(mean, slope)
            bias -= now * 0.1 * slope
            vectors[found] -= now * len(found) ** 0.5 * share[:, None] * back
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability of label 1 for each text."""
    scores = [np.zeros(0)]
    for kinds in _features(texts):
        total, n = 0, 0
        for features, first, last in kinds:
            sums = np.concatenate([[0], np.cumsum(model.table[features], dtype=np.float64)])
            total, n = total + sums[last] - sums[first], n + last - first
        scores.append(total / np.maximum(n, 1) + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -35, 35)))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """A column from 0 to 1, higher for text that is likelier of label 1; null and empty texts get the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model), pa.float64())

    return score(text)
