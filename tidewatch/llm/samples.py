"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import raw_text

#: Columns of a classifier's result.
SCORES = "doc_id long, held_out boolean, score double, predicted int"


def lowest_hashes(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with the lowest hashes of doc_id, of about twice ``limit`` doc_ids.

    Hashes are spread evenly, so a count tells where to cut.  A sort for the
    first ``limit`` rows then gets few more than it keeps, however many tasks
    send it theirs.
    """
    ids = rows.agg(F.approx_count_distinct("doc_id")).first()[0]
    return rows.where((F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) * ids < 2 * limit + 50)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents (doc_id, raw, label), chosen by a hash of doc_id.

    ``learn`` says of a label row whether it may be learned from.  Labels other
    than 0 and 1 are left out; of several labels of one document the greatest
    counts.  The chosen labels are few by ``limit``, so they are broadcast.
    """
    able = labels.where(learn & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (lowest_hashes(able, limit).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", raw_text().alias("raw")).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]))
