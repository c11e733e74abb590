"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence is a handful of shape features of
itself and of the lines before and after it; transition weights tie neighbouring
labels. Forward-backward gives each line its probability of being good, and a
document's score is the mean of these, weighted by line length.

The model is fitted on a bounded sample of labelled documents, every line taking
its document's label. Scoring reads the text and nothing else. Null, empty and
blank texts have a single empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SHAPE_FEATURES = 10

# Bounds of the training sample: documents, and characters of each.
TRAIN_DOCUMENTS = 2_000
TRAIN_CHARS = 20_000
STEPS, RATE, PENALTY = 150, 0.2, 1e-4


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features for the label good, and log-weights of label pairs (bad 0, good 1)."""

    weights: np.ndarray
    pairs: np.ndarray


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per non-blank line, and the lines' lengths."""
    rows, sizes = [], []
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        rows.append((1.0, min(n, 50) / 50, sum(map(line.count, SYMBOLS)) / n, line.count("!") / n, line.count(".") / n,
                     sum(map(str.isupper, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(size / n, 30) / 10, n < 4))
        sizes.append(size)
    own = np.minimum(np.array(rows or [(1.0,) + (0.0,) * (SHAPE_FEATURES - 1)]), 3.0)
    around = np.zeros((len(own), 3 * SHAPE_FEATURES))
    around[:, :SHAPE_FEATURES] = own
    around[1:, SHAPE_FEATURES:2 * SHAPE_FEATURES] = own[:-1]
    around[:-1, 2 * SHAPE_FEATURES:] = own[1:]
    return around, np.array(sizes or [1], dtype=float)


def forward_backward(evidence: np.ndarray, starts: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected number of each pair of neighbouring labels.

    ``evidence`` has the lines of all documents in one row, ``starts`` each
    document's first line and, last, the total. Documents go side by side, one
    line further at a time, as long as they have lines.
    """
    first, counts = starts[:-1], np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, active = first[order], np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    gain = np.exp(np.stack([-np.clip(evidence, -60, 60) / 2, np.clip(evidence, -60, 60) / 2], axis=1))
    move = np.exp(pairs - pairs.max())
    ahead, back = np.empty_like(gain), np.full_like(gain, 0.5)
    ahead[first] = gain[first] / gain[first].sum(axis=1, keepdims=True)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        step = (ahead[at - 1] @ move) * gain[at]
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        step = (gain[at] * back[at]) @ move.T
        back[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = ahead * back
    later = np.ones(len(evidence), dtype=bool)
    later[first] = False
    at = np.flatnonzero(later)
    joint = ahead[at - 1][:, :, None] * move * (gain[at] * back[at])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _starts(features: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, features)])


def fit(texts: list[str], labels: list[int]) -> LineModel:
    """Fits the field by gradient ascent (Adam) on the likelihood of the lines' labels."""
    flat = np.zeros(3 * SHAPE_FEATURES + 4)
    if texts:
        features = [line_features(text)[0] for text in texts]
        x, starts, good = np.concatenate(features), _starts(features), np.array(labels, dtype=float)
        counts = np.diff(starts)
        line_labels = np.repeat(good, counts)
        seen_pairs = np.diag([((1 - good) * (counts - 1)).sum(), (good * (counts - 1)).sum()])
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        for step in range(1, STEPS + 1):
            expected, expected_pairs = forward_backward(x @ flat[:-4], starts, flat[-4:].reshape(2, 2))
            slope = np.concatenate([(line_labels - expected) @ x, (seen_pairs - expected_pairs).ravel()]) / len(x) - PENALTY * flat
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            flat = flat + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(flat[:-4], flat[-4:].reshape(2, 2))


def score(model: LineModel, texts: list[str]) -> np.ndarray:
    """Probability-like quality of each text: the length-weighted mean of its lines' P(good)."""
    if not texts:
        return np.zeros(0)
    features, sizes = zip(*map(line_features, texts))
    starts, weight = _starts(features), np.concatenate(sizes)
    good, _ = forward_backward(np.concatenate(features) @ model.weights, starts, model.pairs)
    return np.add.reduceat(good * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_chars: int = TRAIN_CHARS) -> LineModel:
    """Fits a model on at most ``max_documents`` labelled rows (``labels``: doc_id, quality), picked by a hash.

    Of these, texts longer than ``max_chars`` are not used for fitting, which
    bounds what the driver holds.
    """
    picked = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(picked), "doc_id").select("text", "quality").limit(max_documents).toPandas()
    return fit(sample["text"].tolist(), sample["quality"].tolist())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (``doc_id, text``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(model, batch["text"].tolist())})

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id string, score double").select(F.col("doc_id").cast("long").alias("doc_id"), "score")
