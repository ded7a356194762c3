"""Structured Streaming loads: facts and histories maintained from landing streams."""

from tidewell.streaming.facts import stream_fact, stream_patient_history
from tidewell.streaming.upsert import stream_fact_upsert, stream_history_upsert

__all__ = ["stream_fact", "stream_fact_upsert", "stream_history_upsert",
           "stream_patient_history"]
