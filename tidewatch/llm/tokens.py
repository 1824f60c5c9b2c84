"""Token counts of whole documents, huge ones from overlapping chunks.

A merge of a SentencePiece BPE model makes a piece of its vocabulary.  If no
piece has a word start inside it, no merge crosses the place where a blank
follows another character, and the tokens on its two sides do not depend on
each other.  Two chunks that overlap across such a place can be spliced there.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import raw_text

CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 256
WORD_START = "▁"
_STABLE = re.compile(rb"(?<![ ])(?<!\xe2\x96\x81)(?= )")


class ChunkedCounter:
    """Counts tokens as the model gives them for the whole text, a chunk at a time."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        from sentencepiece import SentencePieceProcessor

        self.model, self.chunk, self.overlap = SentencePieceProcessor(model_proto=model), chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.words_apart = all(WORD_START not in p.lstrip(WORD_START) for p in pieces)

    def count_all(self, texts: list[bytes | None]) -> list[int]:
        short = [t if t and len(t) <= self.chunk else b"" for t in texts]
        counts = [len(x) for x in self.model.encode(short, num_threads=1, return_type="numpy")]
        return [self.count(t) if t and len(t) > self.chunk else n for t, n in zip(texts, counts, strict=True)]

    def count(self, text: bytes) -> int:
        """Tokens of one long text: those of each chunk between its splices with the chunks beside it."""
        total, start, spliced = 0, 0, 0
        while True:
            end, splice, overlap = start + self.chunk, None, self.overlap
            while end < len(text) and splice is None:  # widen until both sides agree on a stable place
                end = min(len(text), start + self.chunk + overlap)
                splice = self._stable(text, end - overlap, end) if end < len(text) else None
                overlap *= 4
            end = min(end, len(text)) if splice is None else self._whole_character(text, end)
            begins = self._begins(text[start:end], start)
            if splice is None:
                return total + len(begins) - bisect_left(begins, spliced)
            total += bisect_left(begins, splice) - bisect_left(begins, spliced)
            start, spliced = self._whole_character(text, max(splice - self.overlap, start + 1)), splice

    def _stable(self, text: bytes, low: int, high: int) -> int | None:
        """The last place in the overlap where a blank follows another character, if merges never cross it."""
        found = [m.start() for m in _STABLE.finditer(text, low, high - 1)] if self.words_apart else []
        return next((p for p in reversed(found) if p > low), None)

    def _begins(self, part: bytes, offset: int) -> list[int]:
        """Ascending offsets in the whole text at which the part's tokens begin."""
        return [offset + a for a, _ in self.model.encode(part, return_type="offset_mapping")["offsets"]]

    @staticmethod
    def _whole_character(text: bytes, at: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return at


def token_counts(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    Counts the tokens of the whole text without begin, end or added tokens; a
    null or empty text has none.  ``model_file`` is a SentencePiece model, by
    default piece_bpe_32k.model in the folder TOKENIZER_DIR.  It is read once
    and sent to the tasks (some hundred kilobytes).
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t or b"") for t in texts], pa.int64()),
                     pa.array(counter.count_all(texts), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), raw_text()).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
