"""File-level sources: evidence manifests of table files and report CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evidence_manifest(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Path, size, SHA-256 and modification time of every file under ``paths``.

    Each file is read whole by one task (``binaryFile``), so files must stay
    below Spark's binary-file limit; data lake files are far smaller.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(paths))
    return files.select(F.col("path"), F.col("length").alias("size_bytes"),
                        F.sha2(F.col("content"), 256).alias("sha256"),
                        F.col("modificationTime").alias("modified_at"))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType, fill_numeric: float | None = 0.0) -> DataFrame:
    """A CSV report with a header, every cell read as text and converted to the
    declared type (unparsable cells NULL, numeric NULLs filled); a missing file
    gives an empty frame of that schema."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.option("header", True).schema(text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.trim(F.col(f.name)).try_cast(f.dataType)
        if fill_numeric is not None and isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
            c = F.coalesce(c, F.lit(fill_numeric).cast(f.dataType))
        cols.append(c.alias(f.name))
    return raw.select(*cols)
