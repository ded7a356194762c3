"""Declared schemas of the raw landing tables.

The landing zone declares no types, so these DDL strings are the contract the
staging layer reads with: every column nullable, identifiers and codes as
text, care dates as ``DATE``, record stamps as ``TIMESTAMP_NTZ`` and money,
rates and mileage as ``DECIMAL(18,4)``. Reading with a declared schema (rather
than inferring it) keeps the plan stable when a landing file lacks a column:
the column is read as NULL instead of changing the table's shape.
"""

from __future__ import annotations

# Columns every raw table ends with: creation and version stamps, landing time,
# landing path and the source's own row fingerprint.
COMMON_TAIL = (
    "created_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ, "
    "_loaded_at TIMESTAMP_NTZ, _source_file STRING, _row_hash STRING"
)

_BODIES = {
    "raw_patients": (
        "patient_id STRING, first_name STRING, last_name STRING, date_of_birth DATE, "
        "gender STRING, ssn_last_four STRING, primary_diagnosis_code STRING, "
        "primary_diagnosis_desc STRING, payer_type STRING, payer_name STRING, "
        "medicare_id STRING, medicaid_id STRING, insurance_id STRING, "
        "address_line_1 STRING, address_line_2 STRING, city STRING, state STRING, "
        "zip_code STRING, county STRING, phone_primary STRING, phone_secondary STRING, "
        "emergency_contact_name STRING, emergency_contact_phone STRING, "
        "attending_physician_npi STRING, attending_physician_name STRING, status STRING"
    ),
    "raw_facilities": (
        "facility_id STRING, facility_name STRING, facility_type STRING, npi STRING, "
        "ccn STRING, license_number STRING, address_line_1 STRING, city STRING, "
        "state STRING, zip_code STRING, county STRING, phone STRING, fax STRING, "
        "total_bed_capacity INT, ipu_bed_capacity INT, region STRING, status STRING"
    ),
    "raw_staff": (
        "staff_id STRING, first_name STRING, last_name STRING, discipline STRING, "
        "role STRING, npi STRING, license_number STRING, facility_id STRING, "
        "team_id STRING, hire_date DATE, termination_date DATE, email STRING, "
        "phone STRING, status STRING"
    ),
    "raw_referrals": (
        "referral_id STRING, patient_id STRING, referral_date DATE, referral_source STRING, "
        "referral_source_type STRING, referring_physician_npi STRING, "
        "referring_physician_name STRING, referring_facility_name STRING, "
        "referral_status STRING, referral_outcome STRING, converted_to_admission_id STRING, "
        "conversion_date DATE, decline_reason STRING, pending_reason STRING, "
        "contact_date DATE, evaluation_date DATE, facility_id STRING, "
        "primary_diagnosis_code STRING, payer_type STRING"
    ),
    "raw_admissions": (
        "admission_id STRING, patient_id STRING, episode_id STRING, facility_id STRING, "
        "admission_date DATE, admission_type STRING, admission_source STRING, "
        "referral_id STRING, level_of_care STRING, service_type STRING, "
        "primary_diagnosis_code STRING, attending_physician_npi STRING, nurse_id STRING, "
        "aide_id STRING, social_worker_id STRING, chaplain_id STRING, status STRING"
    ),
    "raw_episodes": (
        "episode_id STRING, patient_id STRING, facility_id STRING, episode_start_date DATE, "
        "episode_end_date DATE, episode_type STRING, benefit_period INT, "
        "certification_start_date DATE, certification_end_date DATE, "
        "recertification_date DATE, level_of_care STRING, primary_diagnosis_code STRING, "
        "primary_diagnosis_desc STRING, attending_physician_npi STRING, payer_type STRING, "
        "payer_name STRING, election_date DATE, revocation_date DATE, status STRING"
    ),
    "raw_discharges": (
        "discharge_id STRING, patient_id STRING, episode_id STRING, admission_id STRING, "
        "facility_id STRING, discharge_date DATE, discharge_reason STRING, "
        "discharge_disposition STRING, length_of_stay INT, final_level_of_care STRING, "
        "death_date DATE, death_location STRING, status STRING"
    ),
    "raw_census": (
        "census_id STRING, census_date DATE, patient_id STRING, episode_id STRING, "
        "facility_id STRING, level_of_care STRING, service_type STRING, payer_type STRING, "
        "payer_name STRING, bed_id STRING, room_id STRING, unit_id STRING, "
        "attending_physician_npi STRING, primary_nurse_id STRING, status STRING"
    ),
    "raw_visits": (
        "visit_id STRING, patient_id STRING, episode_id STRING, staff_id STRING, "
        "facility_id STRING, visit_date DATE, visit_start_time TIMESTAMP_NTZ, "
        "visit_end_time TIMESTAMP_NTZ, discipline STRING, visit_type STRING, "
        "visit_status STRING, mileage DECIMAL(18,4)"
    ),
    "raw_billing_claims": (
        "claim_id STRING, patient_id STRING, episode_id STRING, facility_id STRING, "
        "claim_type STRING, claim_status STRING, service_from_date DATE, "
        "service_to_date DATE, level_of_care STRING, revenue_code STRING, "
        "hcpcs_code STRING, billed_amount DECIMAL(18,4), allowed_amount DECIMAL(18,4), "
        "paid_amount DECIMAL(18,4), adjustment_amount DECIMAL(18,4), payer_type STRING, "
        "payer_name STRING, submission_date DATE, payment_date DATE, "
        "denial_reason_code STRING"
    ),
    "raw_budget": (
        "budget_id STRING, facility_id STRING, budget_year INT, budget_month INT, "
        "budget_date DATE, adc_budget DECIMAL(18,4), admissions_budget DECIMAL(18,4), "
        "discharges_budget DECIMAL(18,4), referrals_budget DECIMAL(18,4), "
        "revenue_budget DECIMAL(18,4), expense_budget DECIMAL(18,4), "
        "fte_budget DECIMAL(18,4)"
    ),
    "raw_diagnoses": (
        "diagnosis_id STRING, patient_id STRING, episode_id STRING, icd10_code STRING, "
        "diagnosis_description STRING, diagnosis_type STRING, diagnosis_rank INT, "
        "onset_date DATE, resolved_date DATE, status STRING"
    ),
    "raw_care_plans": (
        "care_plan_id STRING, patient_id STRING, episode_id STRING, plan_type STRING, "
        "effective_date DATE, review_date DATE, discipline STRING, "
        "visit_frequency STRING, goals STRING, status STRING"
    ),
    "raw_medications": (
        "medication_id STRING, patient_id STRING, episode_id STRING, ndc_code STRING, "
        "medication_name STRING, dosage STRING, frequency STRING, route STRING, "
        "prescriber_npi STRING, start_date DATE, end_date DATE, hospice_related BOOLEAN, "
        "status STRING"
    ),
    "raw_clinical_assessments": (
        "assessment_id STRING, patient_id STRING, episode_id STRING, "
        "assessment_type STRING, assessment_date DATE, assessor_staff_id STRING, "
        "pps_score INT, pain_level INT, functional_status STRING, "
        "oasis_assessment_flag BOOLEAN, status STRING"
    ),
}

RAW_SCHEMAS: dict[str, str] = {name: f"{body}, {COMMON_TAIL}" for name, body in _BODIES.items()}

# The natural key of each raw table is its first column.
RAW_KEYS: dict[str, str] = {name: body.split(" ", 1)[0] for name, body in _BODIES.items()}


def raw_columns(table: str) -> list[str]:
    """Column names of a raw table, in declared order."""
    return [part.strip().split(" ", 1)[0] for part in RAW_SCHEMAS[table].split(", ")]
