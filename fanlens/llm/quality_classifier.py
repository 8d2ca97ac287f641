"""Text quality classifier: a linear support vector machine over naive Bayes features.

A text is the set of its word n-grams, endings and repetitions. Each is an indicator scaled by the
log ratio of how often texts of either class have it. A linear hinge-loss model over the scaled
indicators is fitted by dual coordinate descent, and a logistic curve turns margins into scores.

One task fits the model on a bounded sample of labelled texts; its weights are one small array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.text import Words, chunks, mix

BITS = 18
SAMPLE = 12_000
LAGS = (1, 2, 7)


def indicators(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``features, bounds``: text i has the distinct features ``features[bounds[i]:bounds[i + 1]]``.

    They are hashes of words, word pairs, word endings (three bytes), and of how large a share of the
    words repeats an earlier neighbour or any earlier word."""
    words = Words(texts, fold=True)
    n, count = len(words.hashes), np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), count)
    ending = np.zeros(n, np.uint64)
    for k in range(3):
        at = words.ends - 1 - k
        ending = ending << np.uint64(8) | np.where(at >= words.starts, words.data[at], 0).astype(np.uint64)
    parts = [(owner, words.hashes), (owner, mix(ending + np.uint64(1 << 40)))]
    if n > 1:
        inside = owner[1:] == owner[:-1]
        parts.append((owner[1:][inside], words.windows(2)[inside]))
    texts_range = np.arange(len(texts))
    least = np.maximum(count, 1)
    for lag in LAGS:
        same = np.zeros(n, bool)
        same[lag:] = (words.hashes[lag:] == words.hashes[:-lag]) & (owner[lag:] == owner[:-lag]) if n > lag else False
        share = np.bincount(owner[same], minlength=len(texts)) * 10 // least
        parts.append((texts_range, mix(share.astype(np.uint64) + np.uint64(lag << 50))))
    keys = np.concatenate([o.astype(np.int64) << BITS | (h >> np.uint64(64 - BITS)).astype(np.int64) for o, h in parts])
    keys = np.unique(keys)
    return (keys & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.int64) << BITS)


@dataclass(frozen=True)
class Model:
    """Margin of a text: mean weight of its features times the root of their number, plus ``bias``;
    its score: the logistic function of ``slope * margin + shift``."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(1, np.diff(bounds))) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        z = self.slope * self.margins(*indicators(texts)) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + cost * hinge losses`` one dual variable at a time; rows have length 1,
    and the bias is the weight of one more feature that is always there."""
    w, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    values = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                w[rows[i]] += step * values[i]  # a row's features are distinct
                bias += step
                alpha[i] = new
    return w, bias


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of labels over margins, by Newton steps; the slope is
    never negative. Targets stay off 0 and 1, so that separable labels give finite values."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * theta)
        theta -= np.clip(step, -2, 2)
    return max(float(theta[0]), 0.0), float(theta[1])


def fit_rows(texts: list[str], labels: np.ndarray, cost: float = 1.0, rounds: int = 8) -> Model:
    """Fit on texts with labels 0 and 1; every fifth text sets the curve instead of the weights. With
    labels of one class only, every score is the share of label 1."""
    rows = [r for k in range(0, len(texts), 500) for f, b in [indicators(texts[k:k + 500])] for r in np.split(f, b[1:-1])]
    fold = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.zeros(len(rows), bool)
    train, check = np.flatnonzero(~fold), np.flatnonzero(fold) if fold.any() else np.arange(len(rows))
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for i in train:
        counts[labels[i]][rows[i]] += 1
    total = np.bincount(labels[train], minlength=2) + 2
    if len(np.unique(labels[train])) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    ratio = np.log(counts[1] / total[1]) - np.log(counts[0] / total[0])
    ratio[counts[0] + counts[1] <= 3] = 0  # met once: says nothing about other texts
    w, bias = _descend([rows[i] for i in train], 2.0 * labels[train] - 1, ratio, cost, rounds)
    model = Model((w * ratio).astype(np.float32), bias, 1.0, 0.0)
    own = [rows[i] for i in check]
    margins = model.margins(np.concatenate(own), np.cumsum([0, *map(len, own)]))
    return Model(model.weights, bias, *_curve(margins, labels[check]))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
        sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` rows of ``labelled``, those whose hashed ids are smallest. Rows whose
    label isn't 0 or 1 are left out; NULL texts are empty ones. Without rows, every score is 0.5."""
    rows = labelled.select(F.xxhash64(id_col).alias("k"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    rows = rows.where("label in (0, 1)").orderBy("k", "label").limit(sample)

    def task(group: pa.Table) -> pa.Table:
        group = group.sort_by([("k", "ascending"), ("label", "ascending")])
        model = fit_rows([t or "" for t in group["text"].to_pylist()], group["label"].to_numpy())
        return pa.table({"w": pa.array([model.weights.tobytes()], pa.binary()), "bias": [model.bias],
                         "slope": [model.slope], "shift": [model.shift]})

    found = rows.groupBy().applyInArrow(task, "w binary, bias double, slope double, shift double").collect()
    if not found:
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 0.0, 0.0)
    return Model(np.frombuffer(bytes(found[0].w), np.float32), *found[0][1:])


def score(text: Column, model: Model) -> Column:
    """Score of every whole text, from 0 to 1, higher where label 1 is likelier. NULL is an empty text."""

    @F.arrow_udf("double")
    def run(col: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for part in chunks(col))]))

    return run.asNondeterministic()(text)
