"""Lines that repeat across documents, by levelled sorted runs of line hashes.

Documents come in batches.  A batch finds which of its lines are new by
merge-anti-joining the runs of earlier batches, then adds a run of its own.
When a level is full, its runs are compacted into one run of the next level, so
a batch meets few runs however many came before it.  Only hashes are moved and
kept, never lines; everything is a DataFrame expression.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_subdir

WHITE = " \t\n\v\f\r"
#: Two 64-bit hashes with different seeds: equal pairs stand for equal lines.
KEY = ["h1", "h2"]
#: Stands for a null doc_id, so that every real one comes before it.
LAST_ID = (1 << 63) - 1
LINES = "h1 bigint, h2 bigint, owner bigint, body bigint, pos int, batch int"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased; other letters stay as they are."""
    bare = F.btrim(line, F.lit(WHITE))
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def _identity(docs: DataFrame) -> list[Column]:
    """A document is known by its id and a hash of its text, so repeated ids don't mix."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("owner"),
            F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("body")]


def line_hashes(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """(h1, h2, owner, body, pos) of every line whose key has ``min_length`` characters or more."""
    lines = docs.select(*_identity(docs), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.select("owner", "body", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.char_length("key") >= min_length).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "owner", "body", "pos")


class SeenLines:
    """The lines of all batches so far, as runs bucketed and sorted by hash.

    Below ``fanout`` runs stand on a level.  Joins with a run need no shuffle of the run.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` that repeat: known from an earlier batch, or held by a smaller ``owner`` of this one."""
        first = lines.groupBy(*KEY).agg(F.min("owner").alias("owner"))
        for run in self.runs():
            first = first.join(run, KEY, "left_anti")
        new = self._written(first)
        self._put(new.select(*KEY), 0)
        # joined by line and document, so a line of very many documents is spread over all tasks
        return lines.join(new, [*KEY, "owner"], "left_anti")

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged, *others = self.levels[level]
            for other in others:
                merged = merged.union(other)
            self.levels[level] = []
            self._put(self._written(merged), level + 1)

    def _written(self, rows: DataFrame) -> DataFrame:
        """The rows as a bucketed table in the shared folder.  Its name is only needed to read it by bucket."""
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", new_subdir(self.spark, "line-runs")).saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # of an external table, this leaves the files
        return run


def repeated_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """(owner, body, drop): places of the lines that each document loses, counted from 0 and sorted.

    The documents are dealt into ``batches`` ranges of doc_id, which go through
    ``SeenLines`` in order, so the smallest doc_id that holds a line keeps it.
    """
    spark = docs.sparkSession
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx(_identity(docs)[0], shares, 1000).alias("at")).first()["at"] or []
    batch = sum((F.when(F.col("owner") > b, 1).otherwise(0) for b in bounds), F.lit(0))
    path = new_subdir(spark, "lines")
    line_hashes(docs, min_length).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines, seen, repeated = spark.read.schema(LINES).parquet(path), SeenLines(spark), None
    for i in range(len(bounds) + 1):
        found = seen.add(lines.where(F.col("batch") == i).drop("batch"))
        repeated = found if repeated is None else repeated.union(found)
    return repeated.groupBy("owner", "body").agg(F.array_sort(F.collect_set("pos")).alias("drop"))


def _without(lines: Column, drop: Column) -> Column:
    """The text of the lines but for those at the places in ``drop``, built from the stretches between them."""
    before = F.concat(F.array(F.lit(-1)), drop)
    after = F.concat(drop, F.array(F.size(lines)))
    return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")


def without_repeated_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """(doc, text, n_lines, n_dropped): each row of ``docs`` as a struct, its remaining text and its number of lines.

    A line is compared by ``line_key``.  One that at least two documents hold
    goes from all but the one with the smallest doc_id, which keeps all its
    copies; lines of fewer than ``min_length`` characters stay everywhere.  A
    null or empty text is one empty line.  A null doc_id counts as greater than
    all others.  Rows with one doc_id count as one document; each keeps its own
    row.  Other columns are carried in ``doc`` as they are, whatever their names.
    """
    given = docs.select(F.struct("*").alias("doc"), *_identity(docs))
    # the lines are bound to a name, or each stretch would split the text again
    split = F.array(F.split(F.coalesce("doc.text", F.lit("")), "\n"))
    kept = F.transform(split, lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("drop").isNotNull(), _without(lines, F.col("drop"))).alias("text")))[0]
    joined = given.join(repeated_lines(docs, min_length, batches), ["owner", "body"], "left")
    return joined.select("doc", "drop", kept.alias("kept")).select(
        "doc", F.coalesce("kept.text", "doc.text", F.lit("")).alias("text"), "kept.n_lines",
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"))


def line_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document once repeated lines are gone."""
    return without_repeated_lines(docs.select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
