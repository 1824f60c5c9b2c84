"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes matches a pattern, so
equal passages give equal chunks wherever they stand.  Chunk bodies are moved
once, to verify that a digest stands for one body only; after that, documents
are compared by their recipes, the ordered lists of chunk identifiers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import mix, raw_text

WINDOW_STEPS = (1, 2, 4, 8, 16)  # the rolling hash covers the last 32 bytes
CHUNK_BITS = 11  # a cut after 2 KiB of text on average
MIN_CHUNK, MAX_CHUNK = 512, 32768
#: Digests with several bodies that tasks are told of; a 16-byte digest has none below some 2^60 chunks.
MAX_CLASHES = 10_000
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(raw: bytes) -> list[int]:
    """End offsets of the text's chunks; an empty text has none."""
    size = len(raw)
    if size <= MIN_CHUNK:
        return [size] if size else []
    rolling = GEAR[np.frombuffer(raw, np.uint8)]
    for step in WINDOW_STEPS:
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    ends, start = [], 0
    for end in [*(np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist(), size]:
        while end - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if end - start >= MIN_CHUNK or (end == size and end > start):
            ends.append(end)
            start = end
    return ends


def chunks(raw: bytes | None) -> list[bytes]:
    raw = raw or b""
    ends = cuts(raw)
    return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _digest(body: bytes, size: int) -> bytes:
    return hashlib.blake2b(body, digest_size=size).digest()


def recipes(docs: DataFrame, digest_size: int = 16) -> DataFrame:
    """(doc_id, row, text_sha256, recipe): equal recipes mean equal texts.  ``row`` numbers the input rows."""
    given = docs.select(F.col("doc_id").cast("long"), raw_text())

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c: None for raw in batch.column(1).to_pylist() for c in chunks(raw)}
            yield pa.RecordBatch.from_arrays([pa.array([_digest(c, digest_size) for c in found], pa.binary()),
                                              pa.array(list(found), pa.binary())], names=["digest", "body"])

    moved = given.mapInArrow(bodies, "digest binary, body binary")
    several = (moved.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
               .where("low <> high").select("digest"))
    clashes = stored(several, "chunk-clashes")
    variants: dict[bytes, int] = {}
    if not clashes.isEmpty():
        found = moved.join(clashes, "digest", "left_semi").distinct().limit(MAX_CLASHES + 1).collect()
        if len(found) > MAX_CLASHES:
            raise ValueError(f"over {MAX_CLASHES} chunks share digests of {digest_size} bytes; use longer digests")
        variants = {bytes(r.body): i for i, r in enumerate(sorted(found, key=lambda r: bytes(r.body)), 1)}

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lists = [], []
            for raw in batch.column(1).to_pylist():
                hashes.append(hashlib.sha256(raw or b"").hexdigest())
                lists.append(b"".join(_digest(c, digest_size) + variants.get(c, 0).to_bytes(2) for c in chunks(raw)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes), pa.array(lists, pa.binary())],
                                             names=["doc_id", "text_sha256", "recipe"])

    return stored(given.mapInArrow(listed, "doc_id long, text_sha256 string, recipe binary")
                  .withColumn("row", F.monotonically_increasing_id()), "recipes")


def exact_duplicates(docs: DataFrame, digest_size: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; a null text counts as empty.
    The row with the greatest doc_id of a group stays; of repeated rows of that
    doc_id, one does.  A null doc_id stays only where the group has no other.
    Columns other than doc_id and text are ignored.
    """
    listed = recipes(docs, digest_size)
    groups = listed.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                          F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  One key of doc_id and text serves both the join and the
    removal of repeated rows, so that whole documents are moved once."""
    def key(sha: Column) -> Column:
        return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("-")), sha).alias("key")

    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")))
    own = docs.select(key(F.sha2(F.coalesce(raw_text(), F.lit(b"")), 256)), F.struct("*").alias("document"))
    return own.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
