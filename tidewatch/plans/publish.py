"""Atomic publication of table sets, incremental mart merge, and run locks.

A published set lives in ``<root>/versions/<version>/<table>``.  After every
table of a version is written, one commit file ``<root>/commits/<time>``
naming the version appears in a single rename; readers take the newest
commit.  Nothing is overwritten or deleted to publish, so readers see the
previous complete set or the new one, never a mix.  A failed publish removes
the version folder it created.
"""

from __future__ import annotations

import hashlib
import inspect
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fit_shuffles, work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Make a file appear with its text in one step; False if another run's file already stands there."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{target.getParent()}/.{uuid.uuid4().hex}.tmp")
    _write_text(spark, draft.toString(), text)
    jvm = spark.sparkContext._jvm
    plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), plain)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def numbered_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the commits or marks in a folder, oldest first."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(name for st in fs.listStatus(p) if (name := st.getPath().getName()).isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    names = numbered_files(spark, f"{root}/commits")
    return _read_text(spark, f"{root}/commits/{names[-1]}") if names else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root}/versions/{v}/{table}")


OPEN_FILES = 64


@contextmanager
def files_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let each writing task keep a file open for each partition value, instead of sorting its rows by them first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, "0")
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_in_place(df: DataFrame, parts: list[str], path: str) -> None:
    """Write a table with few partition values, at most ``OPEN_FILES``, without moving or sorting its rows.

    Row groups are small, as a task fills one for each value at the same time.
    """
    with files_side_by_side(df.sparkSession):
        (df.write.mode("errorifexists").partitionBy(*parts).option("compression", "zstd")
         .option("parquet.block.size", 8 << 20).parquet(path))


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None, version: str | None = None,
                   in_place: bool = False) -> str:
    """Write every table under a new version, then switch CURRENT to it in one rename.

    ``in_place`` is for large tables with few partition values (see ``write_in_place``).
    """
    version = version or uuid.uuid4().hex
    vdir = f"{root}/versions/{version}"
    fs, vpath = _fs(spark, vdir)
    if fs.exists(vpath):
        raise FileExistsError(f"version {version} already exists under {root}")
    try:
        for name, df in tables.items():
            parts = (partition_by or {}).get(name)
            if parts and in_place:
                write_in_place(df, parts, f"{vdir}/{name}")
                continue
            if parts:
                # a partition's rows meet in one task, or in a few where they are many
                df = df.hint("rebalance", *parts)
            w = df.write.mode("errorifexists")
            if parts:
                w = w.partitionBy(*parts)
            w.parquet(f"{vdir}/{name}")
        tmp = f"{root}/commits/.{version}.tmp"
        _write_text(spark, tmp, version, overwrite=False)
        _, tpath = _fs(spark, tmp)
        _, cpath = _fs(spark, f"{root}/commits/{time.time_ns():020d}")
        if not fs.rename(tpath, cpath):
            raise OSError("could not commit the version")
    except Exception:
        # this run created the version folder: remove the partial output
        fs.delete(vpath, True)
        raise
    return version


def publish_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Row count of each table of the current version (read back from the published files)."""
    parts = [read_published(spark, root, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of a set of input files (names, sizes, modification times)."""
    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().toString()):
            h.update(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:24]


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of the files under those of the paths that exist."""
    found = [_fs(spark, path) for path in paths]
    return sum(fs.getContentSummary(p).getLength() for fs, p in found if fs.exists(p))


def derived_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                  code: list[ModuleType], partition_by: list[str] | None = None, in_place: bool = False) -> DataFrame:
    """A table that is made from input files, published once for each state of those files.

    While the files stay as they are, readers get the published version and
    scan only what they need of it.  When one of them changes, appears or goes,
    or the source of the modules in ``code`` changes, the next reader builds the
    table anew.
    """
    place = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    root, state = f"{work_dir(spark)}/derived/{name}/{place}", input_fingerprint(spark, inputs)
    state += hashlib.sha256("".join(map(inspect.getsource, code)).encode()).hexdigest()[:16]
    fit_shuffles(spark, stored_bytes(spark, inputs))
    version = current_version(spark, root)
    if version is None or version.partition("-")[0] != state:
        publish_tables(spark, root, {name: build()}, {name: partition_by} if partition_by else None,
                       version=f"{state}-{uuid.uuid4().hex}", in_place=in_place)
    return read_published(spark, root, name)


class RunLock:
    """Exclusive lock of a job folder.

    Locks are numbered files; the newest one counts until its run releases it.
    A live run renews the file's time again and again.  One that hasn't been
    renewed for ``stale`` seconds belongs to a dead run, and the next number may
    be taken.  Of several runs that try, one gets it.
    """

    def __init__(self, spark: SparkSession, root: str, owner: str, stale: float = 600):
        self.spark, self.folder, self.owner, self.stale = spark, f"{root}/locks", owner, stale
        self.ended = threading.Event()

    def __enter__(self):
        taken = numbered_files(self.spark, self.folder)
        if taken:
            fs, last = _fs(self.spark, f"{self.folder}/{taken[-1]}")
            _, released = _fs(self.spark, f"{self.folder}/{taken[-1]}.released")
            if not fs.exists(released) and time.time() - fs.getFileStatus(last).getModificationTime() / 1000 < self.stale:
                raise RuntimeError(f"another run holds {self.folder}: {_read_text(self.spark, last.toString())}")
        self.path = f"{self.folder}/{int(taken[-1]) + 1 if taken else 1:020d}"
        if not create_once(self.spark, self.path, self.owner):
            raise RuntimeError(f"another run has just taken {self.path}")
        threading.Thread(target=self._renew, daemon=True).start()
        return self

    def _renew(self) -> None:
        fs, path = _fs(self.spark, self.path)
        while not self.ended.wait(self.stale / 10):
            fs.setTimes(path, int(time.time() * 1000), -1)

    def __exit__(self, *exc):
        self.ended.set()
        _write_text(self.spark, f"{self.path}.released", self.owner)
        return False


# ---------------------------------------------------------------- incremental mart

INCREMENTAL_COLUMNS = ["shipment_id", "ship_date", "delay_event_count", "delivered_late", "delay_hours"]


def record_mark(spark: SparkSession, folder: str, value: str) -> None:
    """Append a progress mark (a new file; earlier marks stay)."""
    _write_text(spark, f"{folder}/{time.time_ns():020d}", value, overwrite=False)


def last_mark(spark: SparkSession, folder: str) -> str | None:
    names = numbered_files(spark, folder)
    return _read_text(spark, f"{folder}/{names[-1]}") if names else None


def merge_mart(prev: DataFrame, fresh: DataFrame, key: str = "shipment_id") -> DataFrame:
    """Upsert: rows of ``fresh`` replace rows of ``prev`` with the same key."""
    return prev.join(fresh.select(key), key, "left_anti").unionByName(fresh)
