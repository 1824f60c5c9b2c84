"""Exact global positions without a single-partition window.

``row_number() over (order by ...)`` without a partition moves every row into
one task.  ``with_position`` instead sorts with Spark's range-partitioned
sort, checkpoints the sorted rows so partition contents stay fixed, counts
rows per partition (one small row per partition) and adds the running offset
of the preceding partitions to each row's index inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key); ties would
    make positions depend on the shuffle.
    """
    work_dir(df.sparkSession)  # make sure a reliable checkpoint folder exists
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # one row per partition of the sort: bounded by the partition count
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx") + F.lit(1))
            .drop("_pid", "_idx", "_off"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (TakeOrderedAndProject:
    each task keeps its own top n, then one task merges at most n per task)."""
    top = df.orderBy(*order).limit(n)
    if name is None:
        return top
    # n rows at most: a single-partition window over them is bounded by n
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running_totals(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over all rows up to and including this one in ``order``.

    Same distributed scheme as ``with_position``: range-partitioned sort,
    checkpoint, per-partition totals (one row per partition) and offsets, then
    a running sum inside each partition.
    """
    work_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0)).alias(f"_o_{c}") for c in cols])
    # the running sum inside a partition follows the sort order kept by _idx
    wp = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(wp))
    return out.drop("_pid", "_idx", *[f"_o_{c}" for c in cols])
