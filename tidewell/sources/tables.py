"""Parquet tables: whole tables replaced in full, and tables whose partitions are replaced.

A table is a folder of numbered copies, of which readers take the newest that Spark's
committer has marked as complete. A run that dies midway leaves the previous copy readable.
Copies before the newest are never read again; removing them is left to the owner.

A table that loads add to is partitioned by a whole number, ``PART``. A load replaces the
partitions it touches. Their new files are written once, beside the table, and then renamed
into it, one partition after another. If this is interrupted, the next load ends it from there.
Replaced partitions are set aside under ``replaced``, where nothing reads them; like older copies
they are left to the owner. One writer per table is assumed.

All paths go through Hadoop's ``FileSystem`` API, so the same code works on a
local disk, HDFS or an object store shared by the cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
PART = "_part"
_DONE = "_MOVED"
CODEC = "zstd"  # surrogate keys and fingerprints are hexadecimal text, which Snappy can't shorten


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _copies(spark: SparkSession, path: str) -> list[str]:
    return [name for name in _folders(spark, path) if name[:1] == "v" and name[1:].isdigit()]


def newest_copy(spark: SparkSession, path: str) -> str | None:
    """Folder of the table's newest complete copy."""
    complete = (f"{path}/{name}" for name in reversed(_copies(spark, path))
                if _exists(spark, f"{path}/{name}/_SUCCESS"))
    return next(complete, None)


def read_table(spark: SparkSession, path: str, with_part: bool = False) -> DataFrame | None:
    """The table at ``path``, or None; ``with_part`` keeps the partition column."""
    copy = newest_copy(spark, path)
    if copy is None:
        return None
    table = spark.read.parquet(copy)
    return table if with_part else table.drop(PART)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole table at ``path``, partitioned if it has the column ``PART``."""
    copies = _copies(df.sparkSession, path)
    copy = f"{path}/v{int(copies[-1][1:]) + 1 if copies else 1:06d}"
    _write(df, copy, "errorifexists")
    if PART in df.columns and not _folders(df.sparkSession, copy):  # keep an empty table's columns
        df.drop(PART).limit(0).write.parquet(f"{copy}/{PART}=0")


def _write(df: DataFrame, target: str, mode: str) -> None:
    if PART not in df.columns:
        df.write.mode(mode).option("compression", CODEC).parquet(target)
        return
    # Adaptive execution splits large partitions over tasks and joins small ones.
    (df.hint("rebalance", F.col(PART)).write.mode(mode).partitionBy(PART)
     .option("compression", CODEC)
     .option("partitionOverwriteMode", "dynamic").parquet(target))


def replace_partitions(df: DataFrame, path: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows in."""
    spark = df.sparkSession
    copy = newest_copy(spark, path)
    aside = f"{path}/next/{copy.rsplit('/', 1)[1]}-{uuid.uuid4().hex[:12]}"
    _write(df, aside, "errorifexists")
    _move(spark, aside, copy)
    remove_made(spark, aside)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _move(spark: SparkSession, aside: str, copy: str) -> None:
    """Rename the partitions under ``aside`` into ``copy``; those already moved are gone there."""
    table, name = aside.rsplit("/next/", 1)
    for part in _folders(spark, aside):
        if part.startswith(f"{PART}="):
            if _exists(spark, f"{copy}/{part}"):
                _rename(spark, f"{copy}/{part}", f"{table}/replaced/{name}-{uuid.uuid4().hex[:6]}")
            _rename(spark, f"{aside}/{part}", copy)
    fs, done = _fs(spark, f"{aside}/{_DONE}")
    fs.create(done, True).close()


def _rename(spark: SparkSession, source: str, folder: str) -> None:
    """Put ``source`` into ``folder`` under its own name."""
    fs, jpath = _fs(spark, source)
    _, into = _fs(spark, folder)
    fs.mkdirs(into)
    if not fs.rename(jpath, _fs(spark, f"{folder}/{jpath.getName()}")[1]):
        raise OSError(f"could not move {source} to {folder}")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """End a replacement that was interrupted while its partitions were moved in."""
    copy = newest_copy(spark, path)
    for name in _folders(spark, f"{path}/next"):
        aside = f"{path}/next/{name}"
        if (copy and copy.endswith(f"/{name.split('-')[0]}") and _exists(spark, f"{aside}/_SUCCESS")
                and not _exists(spark, f"{aside}/{_DONE}")):
            _move(spark, aside, copy)


def side_by_side(tasks: Mapping[str, Callable[[], T]], at_once: int = 8) -> dict[str, T]:
    """Run tasks that write tables of their own at once: small ones don't wait for each other."""
    in_session = inheritable_thread_target(SparkSession.getActiveSession())
    with ThreadPoolExecutor(at_once) as pool:
        running = {name: pool.submit(in_session(task)) for name, task in tasks.items()}
        return {name: task.result() for name, task in running.items()}


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` without storing it (a staging view)."""
    df.createOrReplaceTempView(name)
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage all
    executors share. Only a local-mode session without that setting gets a
    fresh temporary folder, which is then recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidewell-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def store_aside(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows under the work root and read them back, which cuts their lineage."""
    path = f"{work_root(df.sparkSession)}/tidewell/steps/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Tables of one warehouse, laid out as ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty warehouse folder under the session's shared work root."""
        return cls(spark, f"{work_root(spark)}/tidewell/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table in full and return it as read back from storage."""
        write_table(df, self.path(layer, name))
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame | None:
        return read_table(self.spark, self.path(layer, name))
