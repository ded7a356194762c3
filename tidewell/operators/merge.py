"""Keyed upserts and incremental loads on Parquet tables.

A fact is loaded by merging only the rows that landed after the newest
``_loaded_at`` already stored (the high-water mark): rows with a key already
in the table replace it, new keys are inserted, nothing is deleted.

Tables are partitioned by the month in which a key first landed. A key never changes its
partition, so a load rewrites just the months of the keys that it brings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType

from tidewell.sources.tables import (PART, finish_replacement, newest_copy, read_table,
                                     replace_partitions, write_table)

# Keys of a load up to this number go to every task, so the stored table is not shuffled.
FEW_KEYS = 500_000


def high_watermark_filter(df: DataFrame, target: DataFrame | None,
                          ts: str = "_loaded_at") -> DataFrame:
    """Rows strictly newer than the target's greatest ``ts``.

    The mark is a scalar subquery (one global ``max``), evaluated once. With no
    target, or an empty one, every row passes. The comparison is strict: rows
    stamped at or before the mark are not loaded again. Rows without a stamp
    always pass, as nothing tells whether they were loaded; merging them again
    changes nothing.
    """
    if target is None:
        return df
    mark = target.agg(F.max(ts).alias("mark")).scalar()
    return df.where(mark.isNull() | F.col(ts).isNull() | (F.col(ts) > mark))


def carry_columns(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """``delta`` with the columns only ``target`` has, taken from the row each one replaces."""
    target_only = [c for c in target.columns if c not in delta.columns]
    if not target_only:
        return delta
    carried = target.select(F.col(key).alias("_merge_key"), *target_only)
    return (delta.join(carried, delta[key] == carried["_merge_key"], "left")
                 .drop("_merge_key"))


def merge_upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``delta``, insert the rest, delete none.

    New columns in ``delta`` are added, NULL on untouched rows. Columns only
    the target has are carried onto replaced rows from the row they replace.
    ``delta`` must hold one row per key (the latest version); a NULL key never
    matches and is inserted as a new row.
    """
    delta_keys = delta.select(F.col(key).alias("_merge_key"))
    kept = target.join(delta_keys, target[key] == delta_keys["_merge_key"], "left_anti")
    delta = carry_columns(target, delta, key)
    return kept.unionByName(delta, allowMissingColumns=True)


def landing_month(df: DataFrame, ts: str) -> Column:
    """Partition of a new key: year and month of ``ts`` as one number, 0 without a time."""
    if not isinstance(df.schema[ts].dataType, DatetimeType):
        return F.lit(0)
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def merge_into(delta: DataFrame, target_path: str, key: str, ts: str = "_loaded_at",
               version: Sequence[str] = ()) -> None:
    """Upsert ``delta`` into the stored table, rewriting only the partitions of its keys.

    With ``version``, rows older than the stored row of their key are left out. Repeating a
    merge changes nothing, except that rows without a key are inserted again. A column that the
    table lacks is added to all of it, which writes the table anew.
    """
    target = read_table(delta.sparkSession, target_path, with_part=True)
    delta = delta.persist()
    few = delta.count() <= FEW_KEYS
    # One look at the stored keys finds their partitions, their versions and what to carry over.
    versioned = bool(version) and set(version) <= set(target.columns)
    stored = target.withColumn("_stored", F.struct(*version)) if versioned else target
    if few:
        asked = F.broadcast(delta.select(F.col(key).alias("_asked")))
        stored = stored.join(asked, stored[key] == asked["_asked"], "left_semi")
    rows = carry_columns(stored, delta, key)
    if versioned:
        rows = rows.where(F.col("_stored").isNull()
                          | (F.struct(*version) >= F.col("_stored"))).drop("_stored")
    # Only a stored key has a partition, and only such keys replace a row.
    rows = (rows.withColumn("_known", F.col(PART).isNotNull())
            .withColumn(PART, F.coalesce(PART, landing_month(rows, ts))).persist())
    try:
        new, known = rows.drop("_known"), rows.where("_known").select(key)
        if set(new.columns) - set(target.columns):
            write_table(merge_upsert(target, new, key), target_path)
            return
        parts = [r[0] for r in rows.select(PART).distinct().collect()]  # months, not rows
        if parts:
            touched = target.where(F.col(PART).isin(parts))
            replaced = known.withColumnRenamed(key, "_merge_key")
            replaced = F.broadcast(replaced) if few else replaced
            kept = touched.join(replaced, touched[key] == replaced["_merge_key"], "left_anti")
            replace_partitions(kept.unionByName(new), target_path)
    finally:
        rows.unpersist()
        delta.unpersist()


def upsert_table(rows: DataFrame, target_path: str, key: str, ts: str = "_loaded_at",
                 version: Sequence[str] = ()) -> None:
    """Merge ``rows`` into the table at ``target_path``, or write them as its first rows.

    With ``version``, the columns that order a key's versions, stored newer rows stay.
    """
    finish_replacement(rows.sparkSession, target_path)
    if newest_copy(rows.sparkSession, target_path) is None:
        write_table(rows.withColumn(PART, landing_month(rows, ts)), target_path)
        return
    merge_into(rows, target_path, key, ts, version)


def incremental_load(delta: DataFrame, target_path: str, key: str, ts: str = "_loaded_at",
                     columns: Sequence[str] | None = None, full_refresh: bool = False,
                     ) -> DataFrame:
    """Load ``delta`` into the table at ``target_path`` and return the stored result.

    The first run (no stored table) or ``full_refresh`` writes every row. Later runs keep
    the rows above the stored high-water mark; they replace stored rows with the same
    ``key``. ``columns`` fixes the column order of the result (columns neither side has are
    skipped).
    """
    spark = delta.sparkSession
    finish_replacement(spark, target_path)
    target = None if full_refresh else read_table(spark, target_path)
    if target is None:
        write_table(delta.withColumn(PART, landing_month(delta, ts)), target_path)
    else:
        merge_into(high_watermark_filter(delta, target, ts), target_path, key, ts)
    return in_order(read_table(spark, target_path), columns)


def in_order(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """``df`` with those of ``columns`` it has, in that order; all as they are if None."""
    return df if columns is None else df.select(*[c for c in columns if c in df.columns])
