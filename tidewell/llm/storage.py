"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.sources.tables import work_root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's shared work root."""
    return f"{work_root(spark)}/tidewell-llm/{label}-{uuid.uuid4().hex[:12]}"


# Spark then removes a query's shuffle files when it ends, not when the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and return it as read back.

    Cuts the lineage, so a lost executor costs no earlier step, and gives joins
    fresh exchanges that adaptive execution can split when a key is hot. The step's
    shuffle files go at once, so steps don't add up on the executors' disks.
    """
    path, conf = scratch_path(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Join ``df`` by a shuffle at every size.

    For per-document tables that grow with the corpus: a small run then plans
    and costs what a large one does, in proportion.
    """
    return df.hint("merge")


FILTER_BITS = 23


def membership_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of the low ``bits`` bits of 64-bit hashes: no false negatives, fixed size.

    Lets a scan skip rows that no later join needs. With very many hashes it
    skips less, and the join after it still decides.
    """
    low = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    word = F.shiftright(low, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (low % 64).cast("int"))
    rows = (hashes.select(word.alias("word"), bit.alias("bit")).groupBy("word")
            .agg(F.bit_or("bit").alias("bits")).collect())  # at most 2 ** (bits - 6) rows
    bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
    if rows:
        bitmap[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be in the filter."""
    low = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(
        1) == 1
