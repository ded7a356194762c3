"""Keep a fact or a version history current from a stream of landed rows.

Landing files are read with ``readStream`` in arrival order. For a fact, each
micro-batch is cut down to the greatest version of every key it holds, by
``(modified_date, _loaded_at, _row_hash)``. ``foreachBatch`` turns those rows into
fact rows and merges them into the stored table by key. The table stores the
version of its rows, so a late, older version never replaces a newer one and exact
repeats collapse. Nothing else is remembered of a key.

A micro-batch rewrites only the partitions of the keys it changed. A batch that is replayed
after a failure merges the same rows once more, which changes nothing, and the checkpoint of
the source's offsets makes a restart skip and repeat nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.merge import upsert_table
from tidewell.operators.versions import latest_per_key
from tidewell.sources.tables import (PART, finish_replacement, read_table, replace_partitions,
                                     write_table)

VERSION_FIELDS = ("modified_date", "_loaded_at", "_row_hash")
HISTORY_PARTS = 16


def read_landing(spark: SparkSession, source: str, schema: str,
                 max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def run_stream(writer, checkpoint: str) -> None:
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_fact_upsert(spark: SparkSession, source: str, schema: str, key: str,
                       fact_path: str, checkpoint: str,
                       to_fact: Callable[[DataFrame], DataFrame],
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Process every landed file under ``source`` into the fact at ``fact_path``.

    ``to_fact`` maps raw rows (one latest version per key) to fact rows; it
    must keep ``key``. Returns the fact as stored after the last batch.
    """
    raw = read_landing(spark, source, schema, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_table(to_fact(latest_per_key(batch, key)), fact_path, key, version=VERSION_FIELDS)

    run_stream(raw.writeStream.foreachBatch(upsert), checkpoint)
    return read_table(spark, fact_path)


def stream_history_upsert(spark: SparkSession, source: str, schema: str, key: str,
                          versions_path: str, history_path: str, checkpoint: str,
                          to_history: Callable[[DataFrame], DataFrame],
                          max_files_per_trigger: int = 1,
                          backfill: DataFrame | None = None) -> DataFrame:
    """Maintain a full version history from landed rows.

    ``backfill`` holds the raw rows behind a history that was loaded before the
    stream first ran. Such a history is not continued without them, as the versions of
    touched keys would be lost.

    Keys are dealt into parts by hash. Each micro-batch appends its raw rows to a versions
    table (one folder per batch, rewritten if the batch is replayed), then renumbers only the
    keys it touched: their whole history is rebuilt with ``to_history`` from the stored
    versions of the touched parts, and replaces their old rows. A late version therefore
    renumbers older ones and closes their intervals.
    """
    raw = read_landing(spark, source, schema, max_files_per_trigger)
    started = f"{versions_path}/start"
    if read_table(spark, started) is None:
        if backfill is None and read_table(spark, history_path) is not None:
            raise ValueError("pass the raw rows of the stored history as backfill")
        first = spark.createDataFrame([], schema) if backfill is None else backfill
        write_table(to_history(first.select(*raw.columns)).withColumn(PART, _part_of(key)),
                    history_path)
        write_table(first.select(*raw.columns).withColumn(PART, _part_of(key)), started)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        finish_replacement(spark, history_path)
        (batch.withColumn(PART, _part_of(key)).write.mode("overwrite").partitionBy(PART)
         .parquet(f"{versions_path}/batches/batch={batch_id:09d}"))
        touched = batch.select(F.col(key).alias("_touched")).distinct()
        parts = [r[0] for r in batch.select(_part_of(key)).distinct().collect()]
        versions = (spark.read.schema(f"{schema}, {PART} int, batch int")
                    .parquet(f"{versions_path}/batches").select(*batch.columns, PART)
                    .unionByName(read_table(spark, started, with_part=True))
                    .where(F.col(PART).isin(parts)).drop(PART))
        fresh = to_history(versions.join(touched, versions[key] == touched["_touched"],
                                         "left_semi")).withColumn(PART, _part_of(key))
        stored = read_table(spark, history_path, with_part=True)
        kept = stored.where(F.col(PART).isin(parts)).join(
            touched, stored[key] == touched["_touched"], "left_anti")
        if parts:
            replace_partitions(kept.unionByName(fresh), history_path)

    run_stream(raw.writeStream.foreachBatch(upsert), checkpoint)
    return read_table(spark, history_path)


def _part_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(HISTORY_PARTS)).cast("int")
