"""Stream loads of the warehouse's facts and of the patient history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tidewell.plans import intermediate as im
from tidewell.plans import marts
from tidewell.plans.staging import stage
from tidewell.plans.warehouse import FACT_INPUTS, Warehouse
from tidewell.sources.schemas import RAW_KEYS, RAW_SCHEMAS
from tidewell.streaming.upsert import stream_fact_upsert, stream_history_upsert


def stream_fact(wh: Warehouse, fact: str, streamed_table: str, source: str,
                static_raws: Mapping[str, DataFrame] | None = None,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Keep ``fact`` current from raw rows of ``streamed_table`` landing under ``source``.

    Other raw tables the fact reads (for example staff for visits) come from
    ``static_raws`` and are read whole for every micro-batch. Each key ends
    with its greatest version whatever the arrival order, exactly as a batch
    load over all landed rows would give (apart from ``_updated_at``).
    """
    model = FACT_INPUTS[fact]
    static = dict(static_raws or {})

    def to_fact(latest_rows: DataFrame) -> DataFrame:
        raws = {**static, streamed_table: latest_rows}
        staged = {t: stage(raws[t], t) for t in model.reads}
        return marts.fact_rows(fact, model.build(staged, wh), wh.run_ts)

    key = RAW_KEYS[streamed_table]
    stream_fact_upsert(
        wh.spark, source, RAW_SCHEMAS[streamed_table], key,
        wh.store.path("marts", fact), wh.store.path("checkpoints", fact),
        to_fact, max_files_per_trigger)
    return wh.fact(fact)


def stream_patient_history(wh: Warehouse, source: str, max_files_per_trigger: int = 1,
                           backfill: DataFrame | None = None) -> DataFrame:
    """Keep the full patient version history current from landed patient rows.

    ``backfill``: the raw rows of a history that was built before the stream.
    """
    return stream_history_upsert(
        wh.spark, source, RAW_SCHEMAS["raw_patients"], "patient_id",
        wh.store.path("versions", "raw_patients"),
        wh.store.path("int", "int_patients_deduplicated"),
        wh.store.path("checkpoints", "patient_history"),
        lambda versions: im.patient_history(stage(versions, "raw_patients"), wh.as_of),
        max_files_per_trigger, backfill)

