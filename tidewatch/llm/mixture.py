"""Mix the sources of a corpus to target weights.

Documents get hash-random keys and are sorted by them within their source, in
ranges that many tasks share.  Running sums of sizes over the sorted documents
then cut each source at its exact budget; a source whose budget exceeds its
size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WEIGHTS = (3, 1, 2)
#: Mean number of documents of a source that one task sorts.
RANGE_ROWS = 2_000


def word_count(column: str = "text") -> Column:
    """Number of runs of anything but blanks, tabs and line ends (0 for null)."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources by code point, null last, take the weights in turn and share
    ``share`` times the sum of all sizes.  No target exceeds ``most`` times its
    source's size; what it would have above that goes to the others by weight.
    With limits sorted by limit per unit of weight, the sources at their limit
    come first, so running sums tell how many those are.
    """
    everything = Window.partitionBy()  # one row per source
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("_limit", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(from_here)
    levelled = (weighed.withColumn("_level", level)
                .withColumn("_open", F.col("_level") * F.col("_weight") < F.col("_limit")))
    shared = F.min(F.when(F.col("_open"), F.struct(F.col("_limit") / F.col("_weight"), "source", "_level"))).over(everything)
    return (levelled.withColumn("_level", shared["_level"])
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
            .select("source", "source_size", "target"))


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
            seed: int = 7) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    ``size`` is the number of words; a null or blank text has none and nothing
    is taken from it.  ``taken`` counts the words that the mix takes from the
    document: whole repeats of the source first, then the documents in hash
    order up to the source's budget, the last one in part.  Repeated rows of a
    doc_id are documents of their own.  Reruns take the same words.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"))
                   .withColumn("_key", F.xxhash64("doc_id", F.lit(seed))), "mixture-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    targets = source_targets(totals.drop("_n"), share, most, weights)
    targets = stored(targets.join(totals.select(F.col("source").alias("_s"), "_n"), F.col("source").eqNullSafe(F.col("_s")))
                     .drop("_s"), "mixture-targets")
    known = sized.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    ranges = F.ceil(F.col("_n") / RANGE_ROWS)
    known = known.withColumn("_range", F.floor((F.col("_key") / F.lit(2.0 ** 64) + 0.5) * ranges))
    sums = known.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_s"), F.col("_range").alias("_r"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (known.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))))
    budget = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - repeats * F.col("source_size") - F.col("_offset") - F.col("_before")
    taken = repeats * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes words from, with all their columns and ``taken``, the number of words, repeats
    counted; an earlier column of that name is replaced.

    Repeated rows of a doc_id, and rows without one, each get their own share:
    rows of one doc_id, source and size are alike to the mix and are numbered.
    """
    def numbered(rows: DataFrame, size: Column, order: Column) -> DataFrame:
        key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), size,
                          F.concat(F.lit("s"), F.col("source").cast("string")))
        return (rows.select(key.alias("key"), order.alias("order"), F.struct("*").alias("document"))
                .withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("order"))).drop("order"))

    taken = numbered(mixture(docs).select("doc_id", "source", "size", "taken"), F.col("size"), -F.col("taken"))
    taken = taken.select("key", "nth", F.col("document.taken").alias("taken")).where("taken > 0")
    own = numbered(docs.drop("taken"), word_count(), F.xxhash64("text"))
    return own.join(taken, ["key", "nth"]).select("document.*", "taken")
