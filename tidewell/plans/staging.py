"""Staging layer: one output row per raw row, text cleaned, every column kept.

Codes, statuses and names are space-trimmed and upper-cased; free-text labels
are only trimmed; e-mail is trimmed and lower-cased. Trimming removes blanks
(U+0020) only, so tabs stay; an empty string stays empty. Columns not named
here pass through unchanged, keys and the landing tail included. A staged
table is a lazy view: Catalyst folds it into whatever reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.functions.text import clean_code, lower_trim, trim_spaces
from tidewell.sources.readers import read_raw

# Per raw table: columns trimmed and upper-cased, columns only trimmed, and
# columns trimmed and lower-cased.
STAGING_RULES: dict[str, dict[str, tuple[str, ...]]] = {
    "raw_patients": {
        "upper": ("first_name", "last_name", "gender", "primary_diagnosis_code", "payer_type",
                  "city", "state", "county", "status"),
        "trim": ("primary_diagnosis_desc", "payer_name", "address_line_1", "address_line_2",
                 "zip_code", "attending_physician_name"),
    },
    "raw_facilities": {
        "upper": ("facility_type", "city", "state", "county", "region", "status"),
        "trim": ("facility_name", "address_line_1", "zip_code"),
    },
    "raw_staff": {
        "upper": ("first_name", "last_name", "discipline", "role", "status"),
        "lower": ("email",),
    },
    "raw_referrals": {
        "upper": ("referral_source_type", "referral_status", "referral_outcome",
                  "primary_diagnosis_code", "payer_type"),
        "trim": ("referral_source", "referring_physician_name", "referring_facility_name",
                 "decline_reason", "pending_reason"),
    },
    "raw_admissions": {
        "upper": ("admission_type", "admission_source", "level_of_care", "service_type",
                  "primary_diagnosis_code", "status"),
    },
    "raw_episodes": {
        "upper": ("episode_type", "level_of_care", "primary_diagnosis_code", "payer_type",
                  "status"),
        "trim": ("primary_diagnosis_desc", "payer_name"),
    },
    "raw_discharges": {
        "upper": ("discharge_reason", "discharge_disposition", "final_level_of_care",
                  "death_location", "status"),
    },
    "raw_census": {
        "upper": ("level_of_care", "service_type", "payer_type", "status"),
        "trim": ("payer_name",),
    },
    "raw_visits": {
        "upper": ("discipline", "visit_type", "visit_status"),
    },
    "raw_billing_claims": {
        "upper": ("claim_type", "claim_status", "level_of_care", "payer_type"),
        "trim": ("payer_name",),
    },
    "raw_budget": {},
    "raw_diagnoses": {
        "upper": ("icd10_code", "diagnosis_type", "status"),
        "trim": ("diagnosis_description",),
    },
    "raw_care_plans": {
        "upper": ("plan_type", "discipline", "status"),
        "trim": ("visit_frequency", "goals"),
    },
    "raw_medications": {
        "upper": ("route", "status"),
        "trim": ("medication_name", "dosage", "frequency"),
    },
    "raw_clinical_assessments": {
        "upper": ("assessment_type", "functional_status", "status"),
    },
}


def stage(df: DataFrame, table: str) -> DataFrame:
    """Apply ``table``'s text rules in one projection, keeping column order."""
    rules = STAGING_RULES[table]
    exprs = {}
    for c in rules.get("upper", ()):
        exprs[c] = clean_code(c)
    for c in rules.get("trim", ()):
        exprs[c] = trim_spaces(c)
    for c in rules.get("lower", ()):
        exprs[c] = lower_trim(c)
    return df.select(*[exprs[c].alias(c) if c in exprs else c for c in df.columns])


def staged(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read raw ``table`` from ``raw_dir`` and stage it."""
    return stage(read_raw(spark, raw_dir, table), table)


def stg_medications(raw: DataFrame) -> DataFrame:
    """Staged medication orders."""
    return stage(raw, "raw_medications")


def stg_diagnoses(raw: DataFrame) -> DataFrame:
    """Staged diagnosis records."""
    return stage(raw, "raw_diagnoses")


def stg_care_plans(raw: DataFrame) -> DataFrame:
    """Staged care plans."""
    return stage(raw, "raw_care_plans")


def stg_clinical_assessments(raw: DataFrame) -> DataFrame:
    """Staged clinical assessments."""
    return stage(raw, "raw_clinical_assessments")
