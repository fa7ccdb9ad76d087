"""Quality classifier: a linear support vector machine over naive Bayes features.

A text's features are the distinct runs of three bytes in it, hashed to 2^18 places, so the model
needs no vocabulary and reads any language.  A few places more say how many word bigrams are one word
twice, to the nearest lower power of two.  Each indicator is scaled by the log of the ratio
between the classes' smoothed counts, and dual coordinate descent fits a hinge-loss separator to
the scaled indicators.  (S. Wang and C. Manning, Baselines and Bigrams, 2012; C.-J. Hsieh et
al., A Dual Coordinate Descent Method for Large-scale Linear SVM, 2008.)
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.llm.text import text_bytes

HASHED = 1 << 18
PLACES = HASHED + 64
#: Added to the number of a text's indicators before it is scaled: short texts, which say little, stay near the bias.
CAUTION = 100


def indicators(text: bytes) -> np.ndarray:
    """The distinct places of the text's features, ascending."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.int32)
    code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(14)
    present = np.zeros(PLACES, bool)
    found = text.split()
    present[HASHED + sum(map(eq, found, found[1:])).bit_length()] = True
    present[code] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class Classifier:
    """Weights by place, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, places: np.ndarray) -> float:
        return float(self.weights[places].sum() / np.sqrt(len(places) + CAUTION)) + self.bias

    def score(self, places: np.ndarray) -> float:
        """The estimated chance of label 1, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(places) + self.shift, -500, 500))))

    def column(self, text: str | Column = "text") -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(indicators(x)) for x in texts], dtype="float64")
        return scores(text_bytes(text))


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 7) -> Classifier:
    """Fit to indicator lists and their labels, 0 or 1.  A fifth of the rows calibrates the score.

    With one class only, every score is near that class; without rows every score is 0.5.
    """
    labels = np.asarray(labels)
    ones, n = int(labels.sum()), len(labels)
    if ones in (0, n):
        return Classifier(np.zeros(PLACES, np.float32), 0.0, 0.0, float(np.log((ones + 0.5) / (n - ones + 0.5))))
    order = np.random.default_rng(seed).permutation(n)
    held = order[: n // 5]
    first = _separator(features, labels, order[n // 5:], cost, passes, seed)
    margins = np.array([first.margin(features[i]) for i in held])
    slope, shift = _calibrate(margins, labels[held]) if 0 < labels[held].sum() < len(held) else (4.0, 0.0)
    whole = _separator(features, labels, order, cost, passes, seed)
    return Classifier(whole.weights.astype(np.float32), whole.bias, slope, shift)


def _separator(features, labels, rows, cost, passes, seed) -> Classifier:
    counts = np.ones((2, PLACES))
    for i in rows:
        counts[labels[i], features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, bias = np.zeros(PLACES), 0.0
    # Rows are scaled by the root of their number of indicators, so long texts don't dominate.
    scale = {i: 1 / np.sqrt(len(features[i]) + CAUTION) for i in rows}
    norm = {i: 1 + float((ratio[features[i]] ** 2).sum()) * scale[i] ** 2 for i in rows}
    share = labels[rows].mean()
    limit = (cost / (2 * (1 - share)), cost / (2 * share))  # both classes weigh the same
    alpha, rng = dict.fromkeys(rows, 0.0), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(rows):
            at, y = features[i], 1 if labels[i] else -1
            gradient = y * (float(w[at] @ ratio[at]) * scale[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), limit[labels[i]])
            if step := (new - alpha[i]) * y:
                w[at] += step * scale[i] * ratio[at]
                bias += step
                alpha[i] = new
    return Classifier(w * ratio, bias)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds as a line in the margin, by Newton's method."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * line)
        line = line + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return float(max(line[0], 1e-3)), float(line[1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_rows: int = 20_000) -> Classifier:
    """A classifier from labelled documents.

    At most ``max_rows`` labels are used, those whose keys have the smallest hashes.  This bounds what
    the fit holds in memory; scores cover every text.  NULL keys and labels are left out.
    """
    sample = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .filter("key is not null and label in (0, 1)").orderBy(F.xxhash64("key"), "key", "label").limit(max_rows))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([indicators(x).tobytes() for x in texts], dtype=object)

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "key")  # at most max_rows rows
            .select("key", "label", packed(text_bytes("text")).alias("places")))
    found = sorted((r.key, r.label, bytes(r.places)) for r in rows.toLocalIterator())
    return fit([np.frombuffer(p, np.int32) for *_, p in found], np.array([y for _, y, _ in found], np.int64))
