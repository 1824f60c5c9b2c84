"""Similarity join of documents on word n-grams with PartEnum signatures.

Two sets whose Jaccard similarity reaches the threshold differ in at most k
elements, and k follows from their sizes.  The feature domain is cut into more
than k parts, so at least some parts hold the same elements of both sets, and
the hash of a part's elements is a signature that the two share.  Sets are
compared within bands of size, each with its own k; a set also takes part in
the next band where larger partners may lie.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import rows_of, stored
from .text import map_batches, mix, raw_text, shingle_hashes, word_hashes

#: Parts beyond k + 1 for small sets: those with more empty parts than this get signatures of empty parts.
SPARE_PARTS = 2
#: Up to so many parts, the combinations of a set's empty parts are few.
FEW_PARTS = 100
BAND_GROWTH = 1.5
#: Words of 64 cells in the sketch by which most candidates are told apart.
SKETCH_WORDS = 4
#: Numbers in a document's description before its finer sketch.
PLAIN_FIELDS = 3 + SKETCH_WORDS + 2
#: Cells in which shingles are counted to tell rare ones from frequent ones: 2 MB, whatever the corpus.
COUNT_CELLS = 1 << 18
COUNT_SLICES = 64
#: Bits that tell tasks which texts to send on: 8 MB, whatever the corpus.
WANTED_BITS = 1 << 26


@lru_cache(maxsize=1 << 14)
def size_bands(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(number, largest size) of the bands that hold the larger set of a similar pair in which ``size`` is the
    smaller; the first is the band of ``size`` itself."""
    found, number, top = [], 0, 1
    while not found or found[-1][1] < size * 100 // percent:
        if top >= size:
            found.append((number, top))
        number, top = number + 1, max(top + 1, int(top * BAND_GROWTH))
    return tuple(found)


def most_different(size: int, percent: int) -> int:
    """Most elements by which two sets of at most ``size`` elements differ when their similarity reaches ``percent``."""
    return 2 * size * (100 - percent) // (100 + percent)


def signatures(values: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set of hashes: sets as similar as ``percent`` share at least one."""
    found: list[np.ndarray] = []
    for number, largest in size_bands(len(values), percent):
        apart, salt = most_different(largest, percent), mix(np.array([number], np.uint64))[0]
        if apart <= 2:
            made: list[int] = []
            _of_small_set(values, apart, int(salt), 0, made)
            found.append(np.array(made, np.uint64))
        else:
            found.append(_of_parts(values, apart + 1, spare_parts(largest, percent), salt))
    return np.concatenate(found)


@lru_cache(maxsize=256)
def _edges(parts: int) -> np.ndarray:
    return np.array([min((i << 64) // parts, (1 << 64) - 1) for i in range(parts + 1)], np.uint64)


@lru_cache(maxsize=256)
def _salts(parts: int, salt: int) -> np.ndarray:
    return mix(np.arange(parts, dtype=np.uint64) + np.uint64(salt))


@lru_cache(maxsize=256)
def spare_parts(largest: int, percent: int) -> int:
    """Parts beyond k + 1 for a band.  Large sets have many parts, some of them empty by chance, so their spare
    parts exceed the expected number of empty ones by five standard deviations."""
    needed, spare = most_different(largest, percent) + 1, SPARE_PARTS
    smallest = largest / BAND_GROWTH * percent / 100
    if needed + spare > FEW_PARTS:
        for _ in range(30):
            empty = (needed + spare) * math.exp(-smallest / (needed + spare))
            spare = math.ceil(empty + 5 * math.sqrt(empty) + 1)
    return spare


def _of_parts(values: np.ndarray, needed: int, spare: int, salt: np.uint64) -> np.ndarray:
    """One signature for each part with elements.  More than ``spare`` parts agree between similar sets; if all of
    those are empty, both sets have so many empty parts.  Small sets then share a combination of them, and the very
    few large sets with as many share a signature of their band."""
    parts = needed + spare
    cuts = np.searchsorted(values, _edges(parts))
    cuts[-1] = len(values)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    held = sums[cuts]
    filled = cuts[1:] > cuts[:-1]
    full = mix(held[1:] - held[:-1] + _salts(parts, int(salt)))[filled]
    empty = np.flatnonzero(~filled).tolist()
    if len(empty) <= spare:
        return full
    if parts > FEW_PARTS:
        return np.append(full, salt)
    none = [hash((int(salt), *c)) & 0xFFFFFFFFFFFFFFFF for c in combinations(empty, spare + 1)]
    return np.concatenate((full, mix(np.array(none, np.uint64))))


def _of_small_set(values: np.ndarray, apart: int, salt: int, depth: int, made: list[int]) -> None:
    """Signatures of all choices of parts that leave ``apart`` parts out.  Where a choice holds no element, the
    other parts hold them all, and these are cut anew by another hash."""
    parts = {0: 1, 1: 3, 2: 4}[apart]
    turned = mix(values + np.uint64(depth + 1))
    part = (turned % np.uint64(parts)).astype(int)
    for chosen in combinations(range(parts), parts - apart):
        own = np.isin(part, chosen)
        key = hash((salt, depth, chosen)) & 0xFFFFFFFFFFFFFFFF
        if own.any() or depth == 3:
            made.append((int(np.bitwise_xor.reduce(turned[own], initial=np.uint64(0))) * 31 + key) & 0xFFFFFFFFFFFFFFFF)
        else:
            _of_small_set(values, apart, key, depth + 1, made)


def sketch(values: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the number of elements in each of 64 cells a word: two sets differ in at least as many elements as
    their sketches differ in bits.  ``words`` is a power of two; halves of a sketch fold onto each other."""
    odd = np.bincount((values & np.uint64(64 * words - 1)).astype(int), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_sketch(values: np.ndarray) -> np.ndarray:
    """A sketch with two to four cells an element; none for sets that the short one serves as well."""
    words = 1 << max(0, (2 * len(values) - 1) // 64).bit_length()
    return sketch(values, words) if words > SKETCH_WORDS else np.zeros(0, np.int64)


def fewest_different(one: np.ndarray, other: np.ndarray) -> int:
    """Elements by which two sets differ at least, from fine sketches of any sizes."""
    if not len(one) or not len(other):
        return 0
    one, other = sorted((one, other), key=len)
    while len(other) > len(one):
        other = other[:len(other) // 2] ^ other[len(other) // 2:]
    return int(np.bitwise_count((one ^ other).view(np.uint64)).sum())


def _features(ngram: int, percent: int):
    """Two kinds of row: (signature, node) for each signature of a set, and for each document ``about``, its doc_id,
    number of shingles, node, sketch, digest and finer sketch, dealt by a signature of its own so that one shuffle carries both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            made, nodes, counts, about = [np.zeros(0, np.uint64)], [], [], []
            for doc_id, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.unique(shingle_hashes(word_hashes(raw), ngram))
                node, drawn = doc_id, [None] * (PLAIN_FIELDS - 3)
                if len(values) and doc_id is not None:
                    key = hashlib.blake2b(values.tobytes(), digest_size=16).digest()
                    if key not in seen:
                        made.append(signatures(values, percent))
                        nodes.append(doc_id)
                        counts.append(len(made[-1]))
                        drawn = [*sketch(values).tolist(), *np.frombuffer(key, np.int64).tolist(), *fine_sketch(values).tolist()]
                    node = seen.setdefault(key, doc_id)
                about.append([doc_id, len(values), node, *drawn])
            found = np.concatenate(made).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.repeat(np.array(nodes, np.int64), counts)),
                 pa.nulls(len(found), pa.list_(pa.int64()))], names=["signature", "node", "about"])
            own = np.array([row if a[0] is None else a[0] for row, a in enumerate(about)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(own.view(np.uint64)).view(np.int64)), pa.nulls(len(about), pa.int64()), pa.array(about, pa.list_(pa.int64()))],
                names=["signature", "node", "about"])
    return run


def _similar(a: Column, b: Column, both: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of ``nodes`` (node) and few others.

    A table of bits, one for each hash of a node, goes to all tasks, so that other texts are dropped where they are
    read.  In a corpus too large for the table it drops fewer; joins with the nodes sort out the rest.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(WANTED_BITS)) + 1
    wanted = (nodes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(wanted), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0).select("node", "text"))


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, ngram: int, percent: int, one_each: bool) -> DataFrame:
    """The pairs (a, b) whose sets are as similar as ``percent``; with ``one_each``, only one a is tried for each b.

    Sizes and sketches tell nearly all others apart, and digests tell equal sets, before any text is moved; the rest is
    settled by exact intersection.
    """
    left = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("na"), F.col("sketch").alias("ka"))
    right = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("nb"), F.col("sketch").alias("kb"))
    apart = sum((F.bit_count(F.col("ka")[i].bitwiseXOR(F.col("kb")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    total = F.col("na") + F.col("nb")
    maybe = (pairs.distinct().join(left, "a").join(right, "b")
             .where((apart * (100 + percent) <= total * (100 - percent))
                    & _similar(F.col("na"), F.col("nb"), F.least("na", "nb"), percent)).select("a", "b", total.alias("total")))

    def near(a: list, b: list, totals: list, da: list, db: list, fa: list, fb: list) -> dict:
        kept = [i for i, (total, one, other) in enumerate(zip(totals, fa, fb, strict=True))
                if fewest_different(np.array(one, np.int64), np.array(other, np.int64)) * (100 + percent)
                <= total * (100 - percent)]
        return {"a": [a[i] for i in kept], "b": [b[i] for i in kept], "equal": [da[i] == db[i] for i in kept]}

    fine = [nodes.select(F.col("node").alias(n), F.col("digest").alias(f"d{n}"), F.col("fine").alias(f"f{n}")) for n in "ab"]
    closer = map_batches(maybe.join(fine[0], "a").join(fine[1], "b").select("a", "b", "total", "da", "db", "fa", "fb"),
                         near, "a long, b long, equal boolean")
    if one_each:
        best = F.min(F.struct(~F.col("equal"), "a"))
        closer = closer.groupBy("b").agg(best.alias("best")).select("best.a", "b", (~F.col("best")["col1"]).alias("equal"))
    closer = stored(closer, "ngram-candidates")

    def alike(a: list, b: list, raw_a: list, raw_b: list) -> dict:
        kept = []
        for i, pair in enumerate(zip(raw_a, raw_b, strict=True)):
            one, other = (np.unique(shingle_hashes(word_hashes(raw), ngram)) for raw in pair)
            both = len(np.intersect1d(one, other, assume_unique=True))
            if both and 100 * both >= percent * (len(one) + len(other) - both):
                kept.append(i)
        return {"a": [a[i] for i in kept], "b": [b[i] for i in kept]}

    both = unlike = closer.where("not equal").select("a", "b")
    for n in "ab":
        own = _texts_of(unlike.select(F.col(n).alias("node")), texts)
        both = both.join(own.select(F.col("node").alias(n), F.col("text").alias(f"raw_{n}")), n)
    return (map_batches(both.select("a", "b", "raw_a", "raw_b"), alike, "a long, b long")
            .union(closer.where("equal").select("a", "b")))


def _shingle_counts(texts: DataFrame, ngram: int) -> np.ndarray:
    """In how many of the texts the shingles of each hashed cell occur.  Each task sends a few packed slices of its
    cells, which are added up slice by slice."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                values = np.unique(shingle_hashes(word_hashes(raw), ngram))
                np.add.at(cells, (values % np.uint64(COUNT_CELLS)).astype(int), 1)
        if cells.any():
            yield packed(dict(enumerate(cells.reshape(COUNT_SLICES, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.int64)
        yield packed(sums)

    def packed(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), pa.array(
            [cells.tobytes() for cells in slices.values()], pa.binary())], names=["slice", "cells"])

    kind = "slice int, cells binary"
    counts = np.zeros((COUNT_SLICES, COUNT_CELLS // COUNT_SLICES), np.int64)
    for part, cells in texts.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        counts[part] = np.frombuffer(cells, np.int64)
    return counts.ravel()


def _pairs_by_rare_shingles(open_nodes: DataFrame, texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components within ``open_nodes`` (node, component) that share one of their rarest
    shingles.

    With all shingles in one order, two similar sets share one of the first (1 - similarity) * size + 1 of each.
    Any order will do; this one puts rare shingles first, so a passage that many documents share brings none of them
    together.  It comes from counts of shingles in a fixed number of hashed cells.
    """
    texts = _texts_of(open_nodes, texts)
    counts = _shingle_counts(texts, ngram)

    def rarest(ids: list, raws: list) -> dict:
        found = {"node": ids, "size": [], "first": []}
        for raw in raws:
            values = np.unique(shingle_hashes(word_hashes(raw), ngram))
            often = counts[(values % np.uint64(COUNT_CELLS)).astype(int)]
            first = np.lexsort((values, often))[:len(values) - (percent * len(values) + 99) // 100 + 1]
            found["size"].append(len(values))
            found["first"].append(values[first].view(np.int64))
        return found

    listed = stored(map_batches(texts, rarest, "node long, size long, first array<long>").join(open_nodes, "node"),
                    "ngram-rare")
    rare = (listed.select("node", "component", "size", F.posexplode("first").alias("place", "shingle"))
            .withColumn("rest", F.col("size") - F.col("place")).drop("place"))
    several = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("shingle"))
    rare = stored(rare.join(stored(several, "ngram-shared"), "shingle", "left_semi"), "ngram-rare")
    a, b = rare.alias("a"), rare.alias("b")
    # from the first shingle that two sets share, they have at most the shorter rest in common
    enough = _similar(F.col("a.size"), F.col("b.size"), F.least("a.rest", "b.rest"), percent)
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & enough)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def similarity_components(docs: DataFrame, ngram: int = 5, percent: int = 80, star_rounds: int = 2) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their sets of word n-grams.

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, n_shingles (size of the set), component_id (smallest
    doc_id reachable over links).  A text shorter than ``ngram`` words is one
    shingle; a null or blank text has no shingle and links with nothing, and
    neither does a row without doc_id, whose component_id is null.
    Repeated rows of a doc_id count as one document.

    Equal sets within a task share one node, so copies cost one row per task.
    A bucket of nodes with one signature is first compared with its smallest
    node, then with members of its largest component, which joins large groups
    at linear cost.
    The last round takes the nodes of all buckets that still hold several
    components and compares those of different components that also share a
    rare shingle, as every similar pair does, so no link between components is
    missed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), raw_text())
    same = Window.partitionBy("signature")
    rows = stored(texts.mapInArrow(_features(ngram, percent), "signature long, node long, about array<long>")
                  .withColumn("a", F.min("node").over(same)).withColumn("last", F.max("node").over(same))
                  .where("a < last or about is not null").select("signature", "node", "a", "about"), "ngram-buckets")
    about = rows.where("about is not null").select(
        *(F.col("about")[i].alias(name) for i, name in enumerate(("doc_id", "n_shingles", "node"))),
        F.slice("about", 4, SKETCH_WORDS).alias("sketch"), F.slice("about", 4 + SKETCH_WORDS, 2).alias("digest"),
        F.slice("about", PLAIN_FIELDS + 1, F.size("about")).alias("fine"))
    buckets = rows.where("node is not null").select("signature", "node", "a")
    nodes = stored(about.where("sketch[0] is not null").select("node", "n_shingles", "sketch", "digest", "fine").dropDuplicates(["node"])
                   .join(buckets.select("node").distinct(), "node", "left_semi"), "ngram-nodes")
    pairs = buckets.where("node <> a").select("a", F.col("node").alias("b"))
    links, components = None, nodes.select("node", F.col("node").alias("component")).distinct()
    for turn in range(star_rounds + 1):
        if turn:
            # only buckets whose nodes lie in several components are still open; those outside a bucket's largest
            # component meet one of its members, another one in each bucket that they share
            hub = F.max(F.struct("members", F.xxhash64("node", "signature", F.lit(turn)), "node", "component")).over(same)
            sized = components.join(components.groupBy("component").agg(F.count("node").alias("members")), "component")
            buckets = stored(buckets.select("signature", "node").join(sized, "node")
                             .withColumn("hub", hub).withColumn("low", F.min("component").over(same))
                             .withColumn("high", F.max("component").over(same))
                             .where("low < high")
                             .select("signature", "node", "component", F.col("hub.node").alias("a"),
                                     F.col("hub.component").alias("other")), "ngram-buckets")
            if turn < star_rounds:
                pairs = buckets.where("component <> other").select("a", F.col("node").alias("b"))
            else:
                pairs = _pairs_by_rare_shingles(buckets.select("node", "component").distinct(), texts, ngram, percent)
        found = stored(_verified(pairs, nodes, texts, ngram, percent, turn < star_rounds), "ngram-links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            joined = connected_components(links).withColumnRenamed("component", "joined")
            components = stored(nodes.select("node").distinct().join(joined, "node", "left")
                                .select("node", F.coalesce("joined", "node").alias("component")), "ngram-components")
    grouped = about.select("doc_id", "n_shingles", "node").join(
        components.where("component <> node"), "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select("doc_id", "n_shingles", "component_id")


def without_similar(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of each group, with all their columns."""
    kept = similarity_components(docs, ngram, percent).where("doc_id = component_id or doc_id is null")
    return rows_of(docs, kept, "left_semi")
