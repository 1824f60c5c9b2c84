"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names, and rows chosen by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_subdir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs no more than its running tasks,
    and everything that reads the result sees the same rows.
    """
    path = new_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is (``left_semi``) or isn't (``left_anti``) in ``ids``, with all their columns
    whatever those are called.  A null doc_id is an id like any other."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("without")
    own = docs.select(*key, F.struct("*").alias("document"))
    return own.join(ids.select(*key).distinct(), ["id", "without"], how).select("document.*")
