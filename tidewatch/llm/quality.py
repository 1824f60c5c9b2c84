"""Document quality by Bradley-Terry pairwise ranking.

Pairs of a better and a worse document teach a linear score: the probability
that the first wins is the logistic function of the difference of their
scores, so only differences of features enter the loss.  A quantile of the
scores then separates documents to keep from documents to reject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import SCORES
from .storage import stored
from .text import is_held_out, map_batches, raw_text

#: Labelled documents that are paired with each other in one task, about, and the pairs among them.
GROUP_ROWS = 20_000
PAIRS = 100_000
#: Documents of either label that a group has on average at least, if there are so many.
RARE = 100
#: A text of so many words has half the weight of a long one.
FEW_WORDS = 2
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": (32, 9), "line": (10, 13),
    "stop": b".,;:'\"-()", "loud": b"!?", "symbol": b"#$%&*@^~+=/", "markup": b"<>{}[]|\\_`", "beyond": range(192, 256),
    "control": [*range(0, 9), 11, 12, *range(14, 32), 127],
}
_CLASS_OF = np.zeros((256, len(CLASSES)))
for _i, _bytes in enumerate(CLASSES.values()):
    _CLASS_OF[list(_bytes), _i] = 1


def features(raw: bytes | None) -> np.ndarray:
    """Shares of character classes, and how long, varied and repetitive the text is.  None depends on a vocabulary."""
    raw = raw or b""
    classes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF
    found, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, m = max(1, len(found)), max(1, len(lines))
    clean = sum(map(bytes.isalpha, found)) / n
    return np.concatenate((
        classes / max(1, len(raw)),
        [np.log1p(len(found)), np.log1p(len(raw) / n), len(set(found)) / n ** 0.9, len(set(lines)) / m, np.log1p(n / m),
         clean, max(map(len, found), default=0) / (len(raw) + 20)]))


@dataclass(frozen=True)
class Ranking:
    """A learned score: ``weights`` on standardised features and their squares, and the score of the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def expand(self, rows: np.ndarray) -> np.ndarray:
        words = np.expm1(rows[:, [len(CLASSES)]])  # shares in a text of a few words say little
        plain = np.clip((rows - self.mean) / self.scale, -6, 6) * (words / (words + FEW_WORDS))
        return np.hstack((plain, plain ** 2))

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """Logistic function of each text's score above the threshold."""
        if not len(texts):
            return np.zeros(0)
        scores = self.expand(np.array([features(t) for t in texts])) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))


def pairs_of(labels: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the better and the worse document of random pairs that every document of the group takes part in."""
    random = np.random.default_rng(seed)
    count = max(PAIRS, len(labels))

    def drawn(places: np.ndarray) -> np.ndarray:
        return random.permutation(np.concatenate((places, random.choice(places, count - len(places)))))

    return drawn(np.flatnonzero(labels == 1)), drawn(np.flatnonzero(labels == 0))


def over_groups(groups: DataFrame, function: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of ``function(group, features, labels, own)``, an array of fixed size."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for row in batch.itertuples():
                labels, own = np.frombuffer(row.labels, np.int8), np.frombuffer(row.own, bool)
                made.append(function(row.group, np.frombuffer(row.features).reshape(len(labels), -1), labels, own).tolist())
            yield pd.DataFrame({"group": batch["group"], "made": made})

    got = groups.mapInPandas(run, "group long, made array<double>").collect()  # one short array a group
    return np.sum([r.made for r in sorted(got, key=lambda r: r.group)], axis=0)


def labelled_groups(docs: DataFrame, labels: DataFrame, group_rows: int) -> DataFrame:
    """Features of all labelled documents outside the held-out fold, dealt by a hash to groups of about ``group_rows``.

    Columns: group, and as bytes the features, the labels, and ``own``.  If one
    label is so rare that a group might go without it, its documents stand in
    several groups, and are ``own`` in one of them.
    """
    learn = ~is_held_out(3, 1) & F.col("doc_id").isNotNull()
    marks = labels.where(learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    seen = map_batches(docs.where(learn).select(F.col("doc_id").cast("long"), raw_text()),
                       lambda ids, raws: {"doc_id": ids, "features": [features(r) for r in raws]},
                       "doc_id long, features array<double>")
    rows = stored(seen.join(marks, "doc_id").dropDuplicates(["doc_id"]), "quality")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    groups = -(-sum(sizes.values()) // group_rows) or 1
    copies = F.lit(1)
    for label, size in sizes.items():
        copies = F.when(F.col("label") == label, min(groups, -(-RARE * groups // size))).otherwise(copies)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).withColumn(
        "group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)))

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        return pd.DataFrame({"group": [key[0]], "features": [np.array(group["features"].tolist(), float).tobytes()],
                             "labels": [group["label"].to_numpy(np.int8).tobytes()],
                             "own": [(group["copy"] == 0).to_numpy(bool).tobytes()]})

    return stored(dealt.groupBy("group").applyInPandas(packed, "group long, features binary, labels binary, own binary"),
                  "quality")


def score_quantile(groups: DataFrame, model: Ranking, share: float) -> float:
    """The score that ``share`` of all documents lie below, from counts in ever narrower bins."""
    bound = float(np.abs(model.weights).sum()) * 36 + 1  # features are clipped at 6, their squares at 36
    low, high, below = -bound, bound, 0.0
    for _ in range(4):
        edges = np.linspace(low, high, 1001)
        counts = over_groups(groups, lambda _, rows, labels, own, edges=edges: np.append(
            np.searchsorted(np.sort(model.expand(rows[own]) @ model.weights), edges, "left"), own.sum()))
        below = share * counts[-1]
        at = int(np.clip(np.searchsorted(counts[:-1], below, "right") - 1, 0, 999))
        low, high = edges[at], edges[at + 1]
    return float((low + high) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, group_rows: int = GROUP_ROWS) -> Ranking:
    """Learn from all labelled documents outside the held-out fold, by Newton steps on the pairwise logistic loss.

    Pairs are of one document of either label and lie within a group.  Each step
    sums the groups' slopes and curvatures.  The threshold is the quantile of all
    scores at the share of rejected documents.  With documents of one label only
    there is no pair to learn from, and every text gets that label.
    """
    groups = labelled_groups(docs, labels, group_rows)
    if groups.isEmpty():
        raise ValueError("no labelled document to learn quality from")
    total, good, *sums = over_groups(groups, lambda _, rows, marks, own: np.concatenate(
        ([own.sum(), marks[own].sum()], rows[own].sum(0), (rows[own] ** 2).sum(0))))
    mean, squares = np.array(sums).reshape(2, -1) / total
    scale = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-6
    weights = np.zeros(2 * len(mean))
    if good in (0, total):
        return Ranking(mean, scale, weights, -1.0 if good else 1.0)

    def step(group: int, rows: np.ndarray, marks: np.ndarray, own: np.ndarray) -> np.ndarray:
        expanded, (better, worse) = model.expand(rows), pairs_of(marks, group)
        apart = expanded[better] - expanded[worse]
        wins = 1 / (1 + np.exp(-np.clip(apart @ model.weights, -50, 50)))
        return np.append(apart.T @ (1 - wins), (apart * (wins * (1 - wins))[:, None]).T @ apart)

    for _ in range(12):
        model = Ranking(mean, scale, weights, 0.0)
        found = over_groups(groups, step)
        slope, curve = found[:len(weights)] - weights, found[len(weights):].reshape(len(weights), -1) + np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights = weights + change
        if np.abs(change).max() < 1e-6:
            break
    return Ranking(mean, scale, weights, score_quantile(groups, Ranking(mean, scale, weights, 0.0), 1 - good / total))


def quality_scores(docs: DataFrame, labels: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``score`` is the probability-like score that the document is worth
    keeping, from its text alone; null and empty texts are scored like any
    other (as texts without words).  ``predicted`` is 1 from 0.5 on.  Repeated
    rows are scored alike, an empty table gives no row, and other columns are
    ignored.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], SCORES)
    model = learn_quality(docs, labels, group_rows)
    scored = map_batches(docs.select(F.col("doc_id").cast("long"), raw_text()),
                         lambda ids, raws: {"doc_id": ids, "score": model.probabilities(raws)},
                         "doc_id long, score double")
    return scored.select("doc_id", is_held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns; none of an empty table."""
    if docs.isEmpty():
        return docs
    model = learn_quality(docs, labels, group_rows)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for raws in batches:
            yield pd.Series(model.probabilities(raws.tolist()))

    return docs.where(score(raw_text()) >= 0.5)
