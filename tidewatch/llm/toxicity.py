"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and the L1 term keeps a weight at
zero until its evidence is strong, so the learned table is small and sparse.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import SCORES, labelled_texts
from .text import STEP, is_held_out, map_batches, mix, raw_text, word_hashes

#: Labelled documents that the weights are learned from.
SAMPLE_ROWS = 12_000
BITS = 22
#: A bucket gets a weight only if so many documents of the sample have it.
LEAST_DOCUMENTS = 3
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\"'()[]*#$%&|<>/\\-_=+~^{}@`",
                         bytes(range(97, 123)) + b" " * 32)


def buckets(raw: bytes | None, bits: int = BITS) -> np.ndarray:
    """Hash buckets of the text's words, word pairs, and pairs with one word skipped, with repeats."""
    hashed = word_hashes((raw or b"").translate(_PLAIN))
    if not len(hashed):
        return np.zeros(0, np.int32)
    hashed = np.concatenate((hashed, mix(hashed[:-1] * STEP + hashed[1:]), mix(hashed[:-2] * STEP - hashed[2:])))
    return (hashed >> np.uint64(64 - bits)).astype(np.int32)


class FollowTheRegularisedLeader:
    """Logistic regression with per-coordinate rates and sparse weights, one example at a time."""

    def __init__(self, size: int, rate: float = 0.3, smooth: float = 1.0, l1: float = 1.5, l2: float = 0.5):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.pull, self.squares = np.zeros(size), np.zeros(size)
        self.bias_pull, self.bias_squares = 0.0, 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        free = np.abs(pull) > self.l1
        return np.where(free, (np.sign(pull) * self.l1 - pull)
                        / ((self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2), 0.0)

    @property
    def bias(self) -> float:
        return -self.bias_pull / ((self.smooth + self.bias_squares ** 0.5) / self.rate)

    def learn(self, at: np.ndarray, label: int, importance: float) -> None:
        weights, bias = self.weights(at), self.bias
        miss = importance * (1 / (1 + np.exp(-np.clip(weights.sum() + bias, -35, 35))) - label)
        before = self.squares[at]
        after = before + miss * miss
        self.pull[at] += miss - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after
        turn = ((self.bias_squares + miss * miss) ** 0.5 - self.bias_squares ** 0.5) / self.rate
        self.bias_pull += miss - turn * bias
        self.bias_squares += miss * miss


class SparseWeights:
    """The buckets that got a weight, ascending, with their weights and the bias."""

    def __init__(self, found: np.ndarray, weights: np.ndarray, bias: float, bits: int = BITS):
        self.found, self.weights, self.bias, self.bits = found, weights, bias, bits

    def probabilities(self, texts: list[bytes | None]) -> list[float]:
        """Of each text: every known bucket counts once, however often it occurs."""
        known = np.zeros(1 << self.bits, bool)
        known[self.found] = True
        made = []
        for raw in texts:
            own = buckets(raw, self.bits)
            places = np.searchsorted(self.found, np.unique(own[known[own]]))
            made.append(float(1 / (1 + np.exp(-np.clip(self.weights[places].sum() + self.bias, -35, 35)))))
        return made


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 3, bits: int = BITS, seed: int = 3) -> SparseWeights:
    """Learn from the documents' distinct buckets in several shuffled passes.  The rarer label counts more, by
    the root of the ratio of their frequencies."""
    if not rows:
        raise ValueError("no labelled document to learn toxicity from")
    counts = np.zeros(1 << bits, np.int32)
    for at in rows:
        counts[at] += 1
    names = np.flatnonzero(counts >= min(LEAST_DOCUMENTS, len(rows)))
    counts[:] = -1
    counts[names] = np.arange(len(names))
    rows = [at[at >= 0] for at in (counts[r] for r in rows)]
    model, random = FollowTheRegularisedLeader(len(names)), np.random.default_rng(seed)
    toxic = max(1, int(labels.sum()))
    importance = (1.0, float(np.clip((len(rows) - toxic) / toxic, 0.01, 100) ** 0.5))
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            model.learn(rows[i], int(labels[i]), importance[int(labels[i])])
    weights = model.weights()
    found = np.flatnonzero(weights)
    return SparseWeights(names[found].astype(np.int32), weights[found], model.bias, bits)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Learns from at most ``sample_rows`` labelled documents outside the held-out
    fold and scores every whole text.  A null or empty text gets the score of a
    text without known words.  ``predicted`` is 1 from a score of 0.5 on.  Repeated rows
    are scored alike, an empty table gives no row, and other columns are ignored.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], SCORES)
    sample = labelled_texts(docs, labels, "toxic", ~is_held_out(5, 0), sample_rows)
    got = map_batches(sample, lambda ids, raws, marks: {
        "doc_id": ids, "label": marks, "buckets": [np.unique(buckets(r)).tobytes() for r in raws]},
        "doc_id long, label int, buckets binary").orderBy("doc_id").toPandas()
    model = fit([np.frombuffer(b, np.int32) for b in got["buckets"]], got["label"].to_numpy())
    scored = map_batches(docs.select(F.col("doc_id").cast("long"), raw_text()),
                         lambda ids, raws: {"doc_id": ids, "score": model.probabilities(raws)},
                         "doc_id long, score double")
    return scored.select("doc_id", is_held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
