"""Words, word hashes and shingles of raw UTF-8 text, as numpy arrays inside tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


_GAPS = bytes(i in b" \t\n\v\f\r" for i in range(256))
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), np.uint64)


def _powers_to(size: int) -> np.ndarray:
    """Powers of the base, and of its inverse, for texts of up to ``size`` bytes."""
    global _powers
    while _powers.shape[1] < size:
        known = _powers.shape[1]
        step = np.array([[pow(_BASE, known, 1 << 64)], [pow(_BASE, -known, 1 << 64)]], np.uint64)
        _powers = np.hstack((_powers, _powers * step))
    return _powers


def word_hashes(raw: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order.

    Words are runs of anything but blank, tab, line feed, vertical tab, form
    feed and carriage return, with A-Z lower-cased.  The hash of a word is a
    polynomial in its letters, taken from running sums over the whole text.
    """
    if not raw:
        return np.zeros(0, np.uint64)
    raw = raw.lower()
    letters = np.frombuffer(raw, np.uint8).astype(np.uint64)
    letters += np.uint64(1)
    gaps = np.frombuffer(b"\1" + raw.translate(_GAPS) + b"\1", bool)
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers_to(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    letters *= powers[:len(letters)]
    np.cumsum(letters, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; a shorter text is one run of all its words."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = (total + hashes[i:len(hashes) - n + 1 + i]) * STEP
    return mix(total + np.uint64(n))


def raw_text(column: str = "text") -> Column:
    """The text's UTF-8 bytes, so that tasks need not decode and encode it again; null stays null."""
    return F.col(column).cast("binary")


def map_batches(df: DataFrame, function: Callable[..., dict], schema: str | StructType) -> DataFrame:
    """``function(*columns as lists) -> {name: values}`` over Arrow batches of ``df``."""
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(kind)
        for batch in batches:
            made = function(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in out], schema=out)

    return df.mapInArrow(run, kind)


def is_held_out(parts: int, remainder: int) -> Column:
    """True for the fold of documents whose crc32 of doc_id's decimal text leaves ``remainder`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def joined_hashes(rows: DataFrame, key: str, order: str, text: str, separator: str, name: str) -> DataFrame:
    """(key, name): SHA-256 in hex of each key's texts in order with ``separator`` between them.

    The texts pass through in sorted batches and are never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, current, sha, kind = True, None, None, None
        for batch in batches:
            kind, keys, digests = batch.column(0).type, [], []
            for own, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if first or own != current:
                    if not first:
                        keys.append(current)
                        digests.append(sha.hexdigest())
                    first, current, sha = False, own, hashlib.sha256()
                else:
                    sha.update(separator.encode())
                sha.update(body)
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names=[key, name])
        if not first:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([sha.hexdigest()])], names=[key, name])

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, order).select(key, raw_text(text))
    return sorted_rows.mapInArrow(run, StructType([rows.schema[key]]).add(name, "string"))
