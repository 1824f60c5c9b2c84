"""Find benchmark items in documents by shingles that any similar window must share.

A window as similar to an item as asked for lacks only so many of the item's
shingles.  One shingle more than that is indexed for each item, the rarest
among the items, so every such window holds an indexed one, whatever words were
changed, added, left out or moved.  For each document and item that meet in an
indexed shingle, the similarity of the best item-sized window is then computed
exactly, from the places of all the item's shingles in the document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import rows_of
from .text import raw_text, shingle_hashes, word_hashes

SHINGLE = 5
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_A_PASS = 20_000
#: Words of several documents that are looked up together.
BLOCK_WORDS = 1 << 14
#: Bits of a shingle's hash that tell most unknown shingles from indexed ones.
MARK_BITS = 22
_PLAIN = bytes.maketrans(b".,;:!?\"'()[]*#$%&|<>/\\-_=+~^{}@`", b" " * 32)


def plain_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words without case and punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(_PLAIN))


class Item:
    """An item's shingles with their counts, and how many of them a similar window shares at least."""

    def __init__(self, hashes: np.ndarray, similarity: float):
        self.words = len(hashes)
        self.size = len(hashes) - SHINGLE + 1
        self.names, self.counts = np.unique(shingle_hashes(hashes, SHINGLE), return_counts=True)
        self.needed = max(1, math.ceil(Fraction(str(similarity)) * self.size))

    def best_window(self, ordered: np.ndarray, places: np.ndarray) -> tuple[float, int]:
        """(similarity, first word) of the document's first best item-sized window, (0, 0) if none shares enough.

        ``ordered`` has the document's shingles in order of their hashes and
        ``places`` where they stand.  Windows may reach over the document's ends.
        """
        low = np.searchsorted(ordered, self.names)
        held = np.searchsorted(ordered, self.names, "right") - low
        if np.minimum(held, self.counts).sum() < self.needed:
            return 0.0, 0
        firsts = np.cumsum(held) - held
        nth = np.arange(held.sum()) - np.repeat(firsts, held)  # among the places of the same shingle
        at = places[np.repeat(low, held) + nth]
        # a shingle counts in windows that hold it and fewer than the item's count of the same before it
        count = np.repeat(self.counts, held)
        begin = at - self.size + 1
        more = np.flatnonzero(nth >= count)
        begin[more] = np.maximum(begin[more], at[more - count[more]] + 1)
        starts = np.unique(np.concatenate((begin, at)))
        shared = np.searchsorted(np.sort(begin), starts, "right") - np.searchsorted(np.sort(at), starts)
        sizes = np.minimum(starts + self.size, len(ordered)) - np.maximum(starts, 0)
        alike = shared / (self.size + sizes - shared)
        best = int(np.argmax(alike))
        return float(alike[best]), max(int(starts[best]), 0)


class ItemIndex:
    """The items by their indexed shingles."""

    def __init__(self, items: dict[int, np.ndarray], similarity: float):
        self.similarity = similarity
        self.items = {i: Item(h, similarity) for i, h in items.items() if len(h) >= SHINGLE}
        self.found: dict[int, list[int]] = defaultdict(list)
        self.marks = np.zeros(1 << MARK_BITS, bool)
        if not self.items:
            return
        names, spread = np.unique(np.concatenate([x.names for x in self.items.values()]), return_counts=True)
        for i, item in self.items.items():
            rarest = np.lexsort((item.names, spread[np.searchsorted(names, item.names)]))
            # so many that a window without any of them lacks too much
            enough = np.searchsorted(np.cumsum(item.counts[rarest]), item.size - item.needed + 1) + 1
            chosen = item.names[rarest[:enough]]
            self.marks[chosen >> np.uint64(64 - MARK_BITS)] = True
            for name in chosen.tolist():
                self.found[name].append(i)

    def leaks(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, float, int, int]]:
        """(document, item, similarity, first word, words) of the best window of each leaked item."""
        shingles = [shingle_hashes(d, SHINGLE) for d in documents]
        together = np.concatenate(shingles)
        at = np.flatnonzero(self.marks[together >> np.uint64(64 - MARK_BITS)])
        owners = np.searchsorted(np.cumsum([len(x) for x in shingles]), at, "right")
        pairs = {(d, i) for d, name in set(zip(owners.tolist(), together[at].tolist(), strict=True))
                 for i in self.found.get(name, ())}
        last = None
        for document, i in sorted(pairs):
            if document != last:
                last, places = document, np.argsort(shingles[document], kind="stable")
                ordered = shingles[document][places]
            alike, start = self.items[i].best_window(ordered, places)
            if alike >= self.similarity:
                yield document, i, alike, start, self.items[i].words


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and leaked benchmark item: doc_id, item_id, similarity, first_word, n_words.

    Compares words without case and punctuation.  ``similarity`` is that of
    the item's 5-word shingles with those of the best item-sized window, from
    word ``first_word`` on.  Items of fewer than 5 words identify nothing and
    match nothing; null texts have no words; equal items each get their row;
    repeated item_ids count once, by their longest text.  Repeated documents
    repeat their rows.
    """
    chosen = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(
        F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    passes = max(1, -(-chosen.count() // ITEMS_A_PASS))
    given = docs.select(F.col("doc_id").cast("long"), raw_text())
    found = None
    for turn in range(passes):
        own = chosen.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        leaks = _leaks(given, {r.item_id: plain_hashes(r.text) for r in own}, similarity)
        found = leaks if found is None else found.union(leaks)
    return found


def _leaks(given: DataFrame, items: dict[int, np.ndarray], similarity: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, similarity)
        names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]

        def made(ids: list, documents: list) -> pa.RecordBatch:
            rows = [(ids[d], *rest) for d, *rest in index.leaks(documents)] if documents else []
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            ids, documents, size = [], [], 0
            for doc_id, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = plain_hashes(raw.decode("utf-8", "replace") if raw else None)
                if len(hashes) >= SHINGLE and index.items:
                    ids.append(doc_id)
                    documents.append(hashes)
                    size += len(hashes)
                if size >= BLOCK_WORDS:
                    yield made(ids, documents)
                    ids, documents, size = [], [], 0
            yield made(ids, documents)

    return given.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, n_words long")


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return rows_of(docs, benchmark_leaks(docs, benchmark, similarity), "left_anti")
