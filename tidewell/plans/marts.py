"""Marts: dimensions replaced in full, facts merged on their natural key.

Every mart row starts with ``pk_<name>``, the SHA-256 surrogate of its natural
key, and carries ``_updated_at``, the run stamp. Facts refer to dimensions by
natural key and join nothing at load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.dates import add_calendar_attributes
from tidewell.functions.keys import hash_key
from tidewell.operators.merge import incremental_load
from tidewell.operators.reshape import date_spine
from tidewell.operators.versions import current_versions
from tidewell.plans.settings import ts_literal

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)

# Natural key and stored columns of each fact, in order (without pk and _updated_at).
FACTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "fact_admissions": ("admission_id", (
        "admission_id", "patient_id", "episode_id", "facility_id", "referral_id",
        "admission_date", "admission_type", "admission_source", "level_of_care",
        "service_type", "primary_diagnosis_code", "status", "_loaded_at")),
    "fact_discharges": ("discharge_id", (
        "discharge_id", "patient_id", "episode_id", "admission_id", "facility_id",
        "discharge_date", "discharge_reason", "discharge_disposition", "length_of_stay",
        "final_level_of_care", "death_date", "death_location", "status", "_loaded_at")),
    "fact_referrals": ("referral_id", (
        "referral_id", "patient_id", "referral_date", "referral_source",
        "referral_source_type", "referring_physician_npi", "referring_physician_name",
        "referring_facility_name", "referral_status", "referral_outcome",
        "converted_to_admission_id", "conversion_date", "decline_reason", "pending_reason",
        "contact_date", "evaluation_date", "facility_id", "primary_diagnosis_code",
        "payer_type", "days_to_contact", "days_to_evaluation", "days_to_conversion",
        "is_converted", "is_pending", "status", "_loaded_at")),
    "fact_episodes": ("episode_id", (
        "episode_id", "patient_id", "facility_id", "episode_start_date", "episode_end_date",
        "episode_type", "benefit_period", "certification_start_date",
        "certification_end_date", "recertification_date", "level_of_care",
        "primary_diagnosis_code", "primary_diagnosis_desc", "payer_type", "payer_name",
        "election_date", "revocation_date", "length_of_stay", "is_active", "status",
        "_loaded_at")),
    "fact_visits": ("visit_id", (
        "visit_id", "patient_id", "episode_id", "staff_id", "facility_id", "visit_date",
        "visit_start_time", "visit_end_time", "visit_duration_minutes", "discipline",
        "visit_type", "visit_status", "mileage", "_loaded_at")),
    "fact_billing": ("claim_id", (
        "claim_id", "patient_id", "episode_id", "facility_id", "claim_type", "claim_status",
        "service_from_date", "service_to_date", "level_of_care", "revenue_code",
        "hcpcs_code", "billed_amount", "allowed_amount", "paid_amount",
        "adjustment_amount", "payer_type", "payer_name", "submission_date", "payment_date",
        "days_to_payment", "denial_reason_code", "is_denied", "_loaded_at")),
    "fact_census": ("census_id", (
        "census_id", "census_date", "patient_id", "episode_id", "facility_id",
        "level_of_care", "service_type", "payer_type", "payer_name",
        "attending_physician_npi", "primary_nurse_id", "status", "_loaded_at")),
    "fact_budget": ("budget_id", (
        "budget_id", "facility_id", "budget_year", "budget_month", "budget_date",
        "adc_budget", "admissions_budget", "discharges_budget", "referrals_budget",
        "revenue_budget", "expense_budget", "fte_budget", "_loaded_at")),
}


# Surrogate key column of each fact.
FACT_PKS = {
    "fact_admissions": "pk_admission", "fact_discharges": "pk_discharge",
    "fact_referrals": "pk_referral", "fact_episodes": "pk_episode", "fact_visits": "pk_visit",
    "fact_billing": "pk_billing", "fact_census": "pk_census", "fact_budget": "pk_budget",
}


def pk_name(fact: str) -> str:
    return FACT_PKS[fact]


def fact_columns(fact: str) -> list[str]:
    """Stored column order of a fact."""
    _, cols = FACTS[fact]
    return [pk_name(fact), *cols, "_updated_at", "_row_hash"]


def fact_rows(fact: str, intermediate: DataFrame, run_ts) -> DataFrame:
    """Project an intermediate table onto a fact's columns with its key and stamp.

    A column the source does not (yet) deliver is left out rather than
    invented; a later load that brings it adds it to the stored table. The stored
    ``modified_date`` lets a stream tell an older version; readers don't see it.
    """
    key, cols = FACTS[fact]
    present = [c for c in (*cols, "modified_date") if c in intermediate.columns]
    return intermediate.select(hash_key(key).alias(pk_name(fact)), *present,
                               ts_literal(run_ts).alias("_updated_at"), "_row_hash")


def load_fact(fact: str, intermediate: DataFrame, target_path: str, run_ts,
              full_refresh: bool = False) -> DataFrame:
    """Merge an intermediate table into the fact stored at ``target_path``.

    Only rows with ``_loaded_at`` above the stored high-water mark are merged
    (all rows on the first run); equal keys are replaced, new keys inserted.
    """
    key, _ = FACTS[fact]
    return incremental_load(fact_rows(fact, intermediate, run_ts), target_path, key,
                            "_loaded_at", fact_columns(fact), full_refresh=full_refresh)


def dim_patients(history: DataFrame, run_ts) -> DataFrame:
    """Current patients only; ``age`` is the validated age."""
    cur = current_versions(history)
    return cur.select(
        hash_key("patient_id").alias("pk_patient"), "patient_id", "first_name", "last_name",
        "full_name", "date_of_birth", F.col("age_validated").alias("age"), "gender",
        "primary_diagnosis_code", "primary_diagnosis_desc", "payer_type", "payer_name",
        "medicare_id", "medicaid_id", "city", "state", "zip_code", "county",
        "attending_physician_npi", "attending_physician_name", "status", "is_current",
        "effective_from", "effective_to", "_loaded_at",
        ts_literal(run_ts).alias("_updated_at"), "_row_hash")


def dim_facilities(facilities: DataFrame, run_ts) -> DataFrame:
    """Latest facilities with a surrogate key; always current."""
    return facilities.select(
        hash_key("facility_id").alias("pk_facility"), "facility_id", "facility_name",
        "facility_type", "npi", "ccn", "city", "state", "zip_code", "county", "region",
        "total_bed_capacity", "ipu_bed_capacity", "status", F.lit(True).alias("is_current"),
        "effective_from", F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        "_loaded_at", ts_literal(run_ts).alias("_updated_at"), "_row_hash")


def dim_staff(staff: DataFrame, run_ts) -> DataFrame:
    """Latest clinicians with a surrogate key; always current."""
    return staff.select(
        hash_key("staff_id").alias("pk_staff"), "staff_id", "first_name", "last_name",
        "full_name", "discipline", "role", "npi", "facility_id", "hire_date",
        "termination_date", "status", F.lit(True).alias("is_current"), "effective_from",
        F.lit(None).cast("timestamp_ntz").alias("effective_to"), "_loaded_at",
        ts_literal(run_ts).alias("_updated_at"), "_row_hash")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension, one row per day with 27 attributes."""
    return date_spine(spark, start, end).select(*add_calendar_attributes("date_day"))
