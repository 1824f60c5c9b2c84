"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes from both ends and gives every position a
distribution over languages; a document's distribution is the mean over all of
its positions.  It is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .samples import lowest_hashes
from .text import is_held_out, raw_text

WINDOW = 48
#: Documents that the network learns from, and windows taken from each, spread over its whole text.
SAMPLE_ROWS = 4_000
WINDOWS_A_DOCUMENT = 8
UNKNOWN = "und"


def windows(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``length`` bytes: (rows, bytes used of each row, text of each row)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    rows = -(-sizes // length)
    first = np.concatenate(([0], np.cumsum(rows)))
    cells = np.zeros(first[-1] * length, np.uint8)
    for at, text in zip(first.tolist(), texts, strict=False):
        cells[at * length:at * length + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), rows)
    used = np.minimum(length, sizes[owner] - (np.arange(first[-1]) - first[owner]) * length)
    return cells.reshape(-1, length), used, owner


class ByteTagger:
    """Two gated recurrent layers, one for each direction, and a softmax at every position.

    ``inputs`` holds the contribution of every byte value to the update gate,
    the reset gate and the candidate state of each direction.  The gates are
    piecewise linear and the candidate is x / (1 + |x|), which cost a fraction
    of exponentials.  Arrays keep the rows last, so that each gate is contiguous.
    """

    def __init__(self, languages: list[str], hidden: int = 6, seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.3).astype(np.float32)

        self.inputs, self.recurrent = start(2, 3 * hidden, 256), start(2, 3 * hidden, hidden)
        self.output, self.output_bias = start(2, len(languages), hidden), np.zeros((len(languages), 1), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.output_bias]

    def _read(self, rows: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States (position, direction, hidden, row) in reading order, and what training needs of each step."""
        h, (count, length) = self.hidden, rows.shape
        states = np.zeros((length + 1, 2, h, count), np.float32)
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        seen, inner, steps = np.empty((2, 3 * h, count), np.float32), np.empty((2, 3 * h, count), np.float32), []
        for t in range(length):
            for d, column in ((0, columns[t]), (1, columns[length - 1 - t])):
                np.take(self.inputs[d], column, axis=1, out=seen[d], mode="clip")
                np.matmul(self.recurrent[d], states[t, d], out=inner[d])
            switch = seen[:, :2 * h] + inner[:, :2 * h]
            switch *= 0.25
            switch += 0.5
            np.clip(switch, 0, 1, out=switch)
            update, reset = switch[:, :h], switch[:, h:]
            new = inner[:, 2 * h:] * reset
            new += seen[:, 2 * h:]
            new /= 1 + np.abs(new)
            change = states[t] - new
            change *= update
            np.add(change, new, out=states[t + 1])
            if keep:
                steps.append((update, reset, new, inner[:, 2 * h:].copy()))
        return states, steps

    def _positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities (position, language, row) from both directions' states at each position."""
        scores = self.output[0] @ states[1:, 0]
        scores += self.output[1] @ states[:0:-1, 1]
        scores += self.output_bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, rows: np.ndarray, used: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss of the positions in use, and its gradient by backpropagation through time."""
        h, length, each = self.hidden, rows.shape[1], np.arange(len(rows))
        states, steps = self._read(rows, True)
        miss = self._positions(states)
        mask = np.arange(length)[:, None] < used
        loss = -np.log(miss[:, labels, each] + 1e-9)[mask].mean()
        miss[:, labels, each] -= 1
        miss *= (mask / mask.sum())[:, None]
        by_direction = (miss, miss[::-1])
        output = np.stack([np.tensordot(by_direction[d], states[1:, d], ((0, 2), (0, 2))) for d in (0, 1)])
        carried, recurrent = np.zeros_like(states[0]), np.zeros_like(self.recurrent)
        on_gates = np.empty((length, 2, 3 * h, len(rows)), np.float32)
        for t in range(length - 1, -1, -1):
            update, reset, new, inner = steps[t]
            carried = carried + np.stack([self.output[d].T @ by_direction[d][t] for d in (0, 1)])
            on_new = carried * (1 - update) * (1 - np.abs(new)) ** 2
            on_update = 0.25 * carried * (states[t] - new) * ((update > 0) & (update < 1))
            on_reset = 0.25 * on_new * inner * ((reset > 0) & (reset < 1))
            on_gates[t] = np.concatenate((on_update, on_reset, on_new), 1)
            on_inner = np.concatenate((on_update, on_reset, on_new * reset), 1)
            recurrent += on_inner @ states[t].transpose(0, 2, 1)
            carried = carried * update + self.recurrent.transpose(0, 2, 1) @ on_inner
        inputs = np.zeros_like(self.inputs)
        for d, order in ((0, rows.T), (1, rows.T[::-1])):
            for gate in range(3 * h):
                inputs[d, gate] = np.bincount(order.ravel(), on_gates[:, d, gate].ravel(), 256)
        return float(loss), [inputs, recurrent, output, miss.sum((0, 2))[:, None]]

    def train(self, rows: np.ndarray, used: np.ndarray, labels: np.ndarray, passes: int = 4, batch: int = 256,
              rate: float = 0.02, seed: int = 6) -> None:
        """Adam over shuffled batches, with a rate that falls to a tenth."""
        random = np.random.default_rng(seed)
        means, squares = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        total, step = passes * -(-len(rows) // batch), 0
        for _ in range(passes):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), batch):
                own, step = order[at:at + batch], step + 1
                _, slopes = self.gradients(rows[own], used[own], labels[own])
                size = float(np.sqrt(sum(float((s * s).sum()) for s in slopes)))
                for p, m, v, s in zip(self.parameters, means, squares, slopes, strict=True):
                    s = s * min(1.0, 1.0 / (size + 1e-9))
                    m += 0.1 * (s - m)
                    v += 0.01 * (s * s - v)
                    p -= rate * (1 - 0.9 * step / total) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def probabilities(self, texts: list[bytes], block: int = 2048) -> np.ndarray:
        """One distribution a text: the mean over all its positions (all equal for an empty text)."""
        rows, used, owner = windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        inside = np.arange(rows.shape[1])[:, None]
        for at in range(0, len(rows), block):
            part = self._positions(self._read(rows[at:at + block], False)[0])
            pooled = np.einsum("tlr,tr->rl", part, (inside < used[at:at + block]).astype(np.float32))
            np.add.at(sums, owner[at:at + block], pooled)
        sizes = np.array([len(t) for t in texts])[:, None]
        return np.where(sizes > 0, sums / np.maximum(sizes, 1), 1 / len(self.languages))


def sample_of_languages(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """At most ``sample_rows`` of the rows (doc_id, lang), by a hash of doc_id, with some of every language.

    A quarter of the sample is set aside in equal shares, so that rare languages
    are in it too; there is a row of each even where they are more than
    ``sample_rows``.
    """
    keyed = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    sizes = keyed.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("lowest")).collect()
    share = max(1, sample_rows // (4 * max(1, len(sizes))))
    known = labelled.sparkSession.createDataFrame(sizes, "lang string, n long, lowest long")
    # hashes are spread evenly, so about twice the share of each language is ranked, not all of it
    few = keyed.join(F.broadcast(known), "lang").where(
        (F.col("place") == F.col("lowest")) | ((F.col("place") / 2.0 ** 64 + 0.5) * F.col("n") < 2 * share + 50))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    shares = few.select("doc_id", "lang", "place", (nth > share).alias("more")).where("not more")
    others = lowest_hashes(keyed, sample_rows).orderBy("place", "doc_id", "lang").limit(sample_rows).withColumn("more", F.lit(True))
    return (shares.union(others).groupBy("doc_id", "lang", "place").agg(F.min("more").alias("more"))
            .orderBy("more", "place", "doc_id", "lang").limit(max(sample_rows, len(sizes))).select("doc_id", "lang"))


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteTagger:
    """Train on windows from a sample of the documents with a language, outside the held-out fold."""
    chosen = sample_of_languages(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")
                                            & ~is_held_out(5, 0)), sample_rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, langs, cells, sizes = [], [], [], []
            for doc_id, lang, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, used, _ = windows([raw])
                for i in np.unique(np.linspace(0, len(rows) - 1, WINDOWS_A_DOCUMENT).astype(int)):
                    ids.append(doc_id), langs.append(lang), cells.append(rows[i].tobytes()), sizes.append(int(used[i]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(langs, pa.string()),
                                              pa.array(cells, pa.binary()), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "lang", "cells", "used"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", raw_text().alias("raw"))
    got = (given.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").where("raw is not null")
           .mapInArrow(spread, "doc_id long, lang string, cells binary, used long")
           .orderBy("doc_id", "cells", "lang").toPandas())
    if not len(got):
        raise ValueError("no document with a language to learn from")
    languages = sorted(set(got["lang"]))
    tagger = ByteTagger(languages)
    cells = np.frombuffer(b"".join(got["cells"]), np.uint8).reshape(-1, WINDOW)
    tagger.train(cells, got["used"].to_numpy(), np.searchsorted(languages, got["lang"].to_numpy(dtype=str)))
    return tagger


def languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    ``lang_pred`` is the likeliest learned language of the whole text and
    ``score`` its share of the pooled distribution; a text that is null or has
    no letter is ``und`` with score 0.  Repeated rows are scored alike, an empty
    table gives no row, and other columns are ignored.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double")
    tagger = learn_languages(docs, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                made = tagger.probabilities([t or b"" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([tagger.languages[i] for i in made.argmax(1)]),
                     pa.array(made.max(1))], names=["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col("doc_id").cast("long"), raw_text(), lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", is_held_out(5, 0).alias("held_out"),
                        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
