"""Spark session settings used by the command line jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for correctness (UTC timestamps) and for scale
# (adaptive execution: runtime broadcast choice, partition coalescing, skew
# join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_MEMORY = "12g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_MEMORY  # the tasks run in this process, too
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def keep_keys_together(spark: SparkSession) -> None:
    """Make Spark shuffle after a union even if its inputs are partitioned alike.

    Spark 4.1 leaves that shuffle out, but adaptive execution may merge the
    partitions of each input in its own way: rows of one key then lie in two
    tasks, and groups, joins and ordered folds over them come out wrong.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


#: Input files of this size, some hundred thousand rows, make a shuffle partition that a task can sort or group in memory.
PARTITION_BYTES = 4 << 20
MERGED_BYTES = 2 * PARTITION_BYTES


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with a number of partitions that grows with the input, at least what the session has.

    A task's memory then stays the same on larger tables.  Adaptive execution
    merges partitions that turn out small, up to ``MERGED_BYTES`` of packed rows
    unless the session sets another size: Spark's own 64 MB unfold to more than
    a gigabyte in a task.
    """
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if merged not in spark.conf.getAll:
        spark.conf.set(merged, str(MERGED_BYTES))
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    known = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-input_bytes // PARTITION_BYTES)
    if wanted > known:
        spark.conf.set(key, str(wanted))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, published tables and stream state.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session without that setting gets a fresh private folder (tests, laptops);
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    keep_keys_together(spark)
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_sc_checkpoint(spark, conf_dir)
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    path = tempfile.mkdtemp(prefix="tidewatch-run-")
    spark.sparkContext.setCheckpointDir(path)
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def _ensure_sc_checkpoint(spark: SparkSession, path: str) -> None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)


def new_subdir(spark: SparkSession, name: str) -> str:
    """Path of a folder under the work dir that no earlier run used; Spark's writers create it."""
    return f"{work_dir(spark)}/{name}/r-{uuid.uuid4().hex}"
