"""Visits watched while their records land: daily counts that close, and alerts with timers.

Records are read in landing order, and landing time drives the clocks: a day closes, and a
planned visit falls due, once a record has landed at or after that instant. Results therefore
don't depend on how records are cut into micro-batches, or on restarts. Both tables are merged
by key, so a replayed batch adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewell.functions.text import clean_code
from tidewell.operators.merge import upsert_table
from tidewell.plans.warehouse import Warehouse
from tidewell.sources.schemas import RAW_SCHEMAS
from tidewell.sources.tables import read_table, remove_made
from tidewell.streaming.upsert import VERSION_FIELDS, read_landing, run_stream

# Records that share the newest landing time may still follow in the next batch.
LANDING_MARGIN = "1 millisecond"


def _millis(ts: Column) -> Column:
    return F.unix_millis(ts.cast("timestamp"))


def _landing(wh: Warehouse, source: str, max_files_per_trigger: int) -> DataFrame:
    return read_landing(wh.spark, source, RAW_SCHEMAS["raw_visits"], max_files_per_trigger)


def _with_clock(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("landed", F.col("_loaded_at").cast("timestamp"))
            .withWatermark("landed", LANDING_MARGIN))


# -- visits per day ----------------------------------------------------------------

def _count_day(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState,
               ) -> Iterator[pd.DataFrame]:
    """Distinct visits and patients of one facility and day; forgotten when the day closes."""
    if state.hasTimedOut:
        state.remove()
        return
    visits, patients = map(set, state.get) if state.exists else (set(), set())
    for frame in frames:
        closes = int(frame["closes"].iloc[0])
        visits.update(frame["visit_id"])
        patients.update(frame["patient_id"].dropna())
    state.update((sorted(visits), sorted(patients)))
    state.setTimeoutTimestamp(max(closes, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"facility_id": [key[0]], "visit_date": [key[1]],
                        "visits": [len(visits)], "patients": [len(patients)]})


def stream_daily_visits(wh: Warehouse, source: str, delay_days: int = 7,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Visits and patients per facility and day, from records that landed in time.

    A record is in time if it lands within ``delay_days`` of the visit's day. Others, and
    those without a date, go to the table ``late_visits``.
    """
    raw = _landing(wh, source, max_files_per_trigger)
    closes_at = F.date_add("visit_date", delay_days)
    in_time = F.coalesce(F.col("_loaded_at") < closes_at.cast("timestamp_ntz"), F.lit(False))
    run_stream(raw.where(~in_time).writeStream.format("parquet")
               .option("path", wh.store.path("marts", "late_visits")),
               wh.store.path("checkpoints", "late_visits"))

    path = wh.store.path("marts", "daily_visits")
    counts = (_with_clock(raw.where(in_time)).withColumn("closes", _millis(closes_at))
              .groupBy("facility_id", "visit_date")
              .applyInPandasWithState(
                  _count_day, "facility_id string, visit_date date, visits long, patients long",
                  "visits array<string>, patients array<string>", "update",
                  GroupStateTimeout.EventTimeTimeout))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        day = F.concat(F.col("visit_date").cast("string"), F.coalesce(
            F.concat(F.lit("="), F.col("facility_id")), F.lit("")))
        upsert_table(batch.withColumn("day_key", day), path, "day_key", "visit_date")

    run_stream(counts.writeStream.outputMode("update").foreachBatch(upsert),
               wh.store.path("checkpoints", "daily_visits"))
    return read_table(wh.spark, path).drop("day_key")


# -- overdue visits ------------------------------------------------------------------

def _looked_at(rows: DataFrame, clock: Column) -> DataFrame:
    """The records that were their visit's newest when they landed, once ``clock`` is reached.

    ``overdue``: nothing newer landed before the planned day fell due. ``newest``: nothing newer
    has landed at all. ``waiting``: the planned day is still to fall due.
    """
    version = F.struct(*VERSION_FIELDS)  # NULL sorts lowest
    landed = Window.partitionBy("visit_id").orderBy("_loaded_at", version)
    before = F.max(version).over(landed.rowsBetween(Window.unboundedPreceding, -1))
    newer = (rows.withColumn("_before", before)
             .where(F.col("_before").isNull() | (version > F.col("_before"))).drop("_before")
             .withColumn("_next", F.lead(F.struct("_loaded_at")).over(landed)))
    is_due = F.col("waiting") & (F.col("due_at") <= clock)
    return newer.select(
        *[c for c in rows.columns if c != "waiting"],
        (is_due & (F.col("_next").isNull() | (F.col("_next._loaded_at") >= F.col("due_at"))))
        .alias("overdue"), F.col("_next").isNull().alias("newest"),
        (F.col("waiting") & (F.col("due_at") > clock)).alias("waiting"), clock.alias("clock"))


def stream_overdue_visits(wh: Warehouse, source: str, grace_days: int = 7,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """One alert per visit and planned day that nobody reported on within ``grace_days``.

    Between micro-batches one version of every visit is stored, as a later record may move it to
    another day. Each micro-batch reads what the one before it stored, so a replayed one finds
    the same alerts. Few, large micro-batches suit that.
    """
    spark, path = wh.spark, wh.store.path("marts", "overdue_visits")
    raw = _landing(wh, source, max_files_per_trigger)
    due_at = F.date_add("visit_date", grace_days).cast("timestamp_ntz")
    planned = clean_code("visit_status") == "SCHEDULED"
    made: list[str] = []

    def watched(batch_id: int) -> str:
        return f"{wh.store.path('versions', 'watched_visits')}/batch={batch_id:09d}"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "visit_id", "visit_date", due_at.alias("due_at"), "patient_id", "staff_id",
            "facility_id", *VERSION_FIELDS,
            F.coalesce(planned & (F.col("_loaded_at") < due_at), F.lit(False)).alias("waiting"))
        times = batch.select(F.col("_loaded_at").alias("clock"))
        if batch_id:
            earlier = spark.read.parquet(watched(batch_id - 1))
            times = times.unionByName(earlier.select("clock"))
            rows = rows.unionByName(earlier.where("newest").select(*rows.columns))
        clock = F.lit(times.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
        _looked_at(rows, clock).where("newest or overdue").write.mode("overwrite").parquet(
            watched(batch_id))
        found = spark.read.parquet(watched(batch_id)).where("overdue").select(
            "visit_id", "visit_date", "due_at", "patient_id", "staff_id", "facility_id",
            F.concat_ws(" ", "visit_id", "visit_date").alias("alert_key"))
        upsert_table(found, path, "alert_key", "visit_date")
        made.append(watched(batch_id))
        if len(made) > 2:  # a replay needs the one before; older ones were written in this run
            remove_made(spark, made.pop(0))

    run_stream(raw.writeStream.foreachBatch(upsert), wh.store.path("checkpoints", "overdue_visits"))
    return read_table(spark, path).drop("alert_key")
