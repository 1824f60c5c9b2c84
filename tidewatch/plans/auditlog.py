"""Appending to the hash-chained audit log.

An append writes its rows and the new heads of all chains to a folder of its
own.  Both become part of the log together, when the next commit number is
taken.  If another run has taken it first, the append starts again from that
run's heads, so ids stay unique and no chain forks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import GENESIS, _seeded_step
from ..operators.ranking import with_position
from ..operators.sequences import fold_sorted
from .publish import _read_text, create_once, numbered_files

COLUMNS = ["id", "store_id", "actor", "actor_role", "action", "entity_type", "entity_id", "payload_json",
           "previous_state_json", "new_state_json", "reason", "request_id", "prev_hash", "event_hash", "created_at"]
HEADS = "store_id string, id bigint, event_hash string"
#: A log with more commits than this in a row by others is better written to later.
TRIES = 20


def chain_heads(rows: DataFrame) -> DataFrame:
    """(store_id, id, event_hash) of each store's last row."""
    return (rows.groupBy("store_id").agg(F.max_by(F.struct("id", "event_hash"), "id").alias("_h"))
            .select("store_id", "_h.id", "_h.event_hash"))


def dealt(entity: Column, name: str, stores: int) -> Column:
    """A store for each entity.  A chain is hashed in sequence, so one store for everything would be one long task."""
    return F.format_string(f"{name}-%03d", F.pmod(F.xxhash64(entity), F.lit(stores)))


def chained(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Rows (all columns but the hashes) with hashes that continue each store's chain from its head."""
    seeds = heads.select("id", "store_id", F.when(F.length("event_hash") == 64, F.col("event_hash"))
                         .otherwise(F.lit(GENESIS)).alias("_seed"))
    feed = rows.unionByName(seeds.join(rows.select("store_id").distinct(), "store_id", "left_semi"), allowMissingColumns=True)
    hashes = fold_sorted(feed, ["store_id"], ["id"], _seeded_step, lambda key: GENESIS,
                         "id bigint, store_id string, expected_prev_hash string, expected_hash string")
    return rows.join(hashes.select("id", F.col("expected_prev_hash").alias("prev_hash"),
                                   F.col("expected_hash").alias("event_hash")), "id").select(*COLUMNS)


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows that were appended to the log under ``root``."""
    versions = [_read_text(spark, f"{root}/commits/{n}") for n in numbered_files(spark, f"{root}/commits")]
    if not versions:
        return spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in COLUMNS))
    return spark.read.parquet(*[f"{root}/appends/{v}/rows" for v in versions])


def append_rows(spark: SparkSession, root: str, log: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """Append ``rows`` to ``log`` and return them with their ids and hashes.

    ``log`` holds the rows from before the first append under ``root``.  The new
    ids follow the greatest one in ``order``, which ends with a unique column;
    columns that the log doesn't have are dropped.
    """
    numbered = with_position(rows, [F.col(c) for c in order], "_position").checkpoint()
    for _ in range(TRIES):
        commits = numbered_files(spark, f"{root}/commits")
        if commits:
            version = _read_text(spark, f"{root}/commits/{commits[-1]}")
            heads = spark.read.schema(HEADS).parquet(f"{root}/appends/{version}/heads")
        else:
            heads = chain_heads(log)
        out = f"{root}/appends/{uuid.uuid4().hex}"
        first = heads.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        new = numbered.withColumn("id", F.col("_position") + first)
        chained(new.select(*[c for c in COLUMNS if c not in ("prev_hash", "event_hash")]), heads).write.parquet(f"{out}/rows")
        written = spark.read.parquet(f"{out}/rows")
        # one small row a store
        chain_heads(heads.unionByName(chain_heads(written))).write.parquet(f"{out}/heads")
        following = int(commits[-1]) + 1 if commits else 1
        if create_once(spark, f"{root}/commits/{following:020d}", out.rpartition("/")[2]):
            return written
    raise RuntimeError(f"other runs keep appending to {root}")


def whole_log(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """The given rows and all appended ones."""
    return log.select(*COLUMNS).unionByName(appended_rows(spark, root))
