"""Sharding: deal records into shards of nearly equal bytes, equal texts together.

Method: a sample of keys, drawn with a chance that grows with the record's size, gives
quantiles of the bytes. They bound ranges of keys; a key that is itself a boundary has a
range of its own. Records are partitioned by range. A range of more than half a shard, which
only a very large group of copies can make, is subdivided. Whole ranges are then dealt to
shards, the largest first, each to the shard with the fewest bytes.

The key is a hash of the text, so equal texts share a range and thus a shard, unless their
range was subdivided. The sample grows with the table (about ``RANGE_ROWS`` rows a range);
only keys and sizes of ranges reach the driver, never records.

Defined results: NULL text has no bytes and forms a group; every record counts one byte more
than its text; repeated rows are dealt like others; an empty table gives no rows; further
columns are kept.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

SHARDS = 8
RANGES_PER_SHARD = 128
RANGE_ROWS = 1_000_000
KEYS_PER_RANGE = 8


def text_size(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text, and one for the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys at the quantiles of the bytes, from a sample weighted by size."""
    per_key = total / (ranges * KEYS_PER_RANGE)
    chance = F.pmod(F.xxhash64("_key", "_copy"), F.lit(1 << 30)) / (1 << 30)
    sample = (rows.where(chance * per_key < F.col("_size")).select("_key", "_size")
              .toPandas().sort_values("_key"))
    bytes_up_to = sample["_size"].clip(lower=per_key).cumsum().to_numpy()
    at = np.searchsorted(bytes_up_to, np.arange(1, ranges) * bytes_up_to[-1] / ranges) \
        if len(sample) else []
    return np.unique(sample["_key"].to_numpy()[at])


def _deal(sizes: list[int], shards: int) -> list[int]:
    """Shard of each piece: the largest piece first, each to the lightest shard."""
    lightest = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda p: (-sizes[p], p)):
        weight, shard_of[piece] = heapq.heappop(lightest)
        heapq.heappush(lightest, (weight + sizes[piece], shard_of[piece]))
    return shard_of


def assign_shards(records: DataFrame, size: Column, group: Column,
                  shards: int = SHARDS) -> DataFrame:
    """``records`` with their ``shard`` and ``slot``, the place in it, counted from 0.

    ``size`` is what shards are to have equal sums of; records with an equal ``group`` stay
    together where they fit.
    """
    rows = stored(records.withColumns({"_size": size, "_key": F.xxhash64(group),
                                       "_copy": F.monotonically_increasing_id()}), "records")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    splitters = _splitters(rows, total, max(shards * RANGES_PER_SHARD, count // RANGE_ROWS))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys) + np.searchsorted(splitters, keys, "right"))

    ranged = stored(rows.withColumn("_range", range_of("_key")), "ranged-records")
    parts = ranged.groupBy("_range").agg(F.greatest(
        F.ceil(F.sum("_size") * 2 * shards / F.lit(max(total, 1))),
        F.ceil(F.count(F.lit(1)) / (8 * RANGE_ROWS))).alias("_parts"))
    pieces = ranged.join(parts, "_range").withColumn(
        "_part", F.pmod(F.xxhash64("_copy"), "_parts")).drop("_parts")
    sums = (pieces.groupBy("_range", "_part").agg(F.sum("_size").alias("size"),
                                                  F.count(F.lit(1)).alias("rows"))
            .orderBy("_range", "_part").toPandas())  # one row per range, not per record
    sums["shard"] = _deal(sums["size"].tolist(), shards)
    sums["first"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    places = records.sparkSession.createDataFrame(
        sums[["_range", "_part", "shard", "first"]].astype("int64").values.tolist(),
        "_range long, _part long, _shard long, _first long")
    within = Window.partitionBy("_range", "_part").orderBy("_key", "_copy")
    return (pieces.withColumn("_rank", F.row_number().over(within) - 1)
            .join(places, ["_range", "_part"])
            .select(*records.columns, F.col("_shard").cast("int").alias("shard"),
                    (F.col("_first") + F.col("_rank")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as Parquet, one folder ``shard=<n>`` per shard, in slot order."""
    (assign_shards(docs, text_size(), F.col("text"), shards)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
