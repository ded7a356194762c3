"""The warehouse's data checks: declared rules per layer and hand-written checks.

Each rule counts offending rows (not-null, accepted values, relationships) or
offending values (unique); a rule passes at zero. Counting never stops a run:
the result is a table of failures per rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.joins import find_orphans, keys_not_in
from tidewell.operators.quality import (
    check_accepted_values,
    check_relationships,
    key_check_counts,
)
from tidewell.sources.schemas import RAW_KEYS

# Staged tables whose key (first column) is checked: not null and unique.
STAGED_KEY_TABLES = (
    "raw_patients", "raw_facilities", "raw_staff", "raw_referrals", "raw_admissions",
    "raw_episodes", "raw_discharges", "raw_census", "raw_visits", "raw_billing_claims",
    "raw_budget", "raw_medications",
)

# Declared rules of the intermediate tables built from raw tables:
# (columns unique and not null, columns not null only).
INTERMEDIATE_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "int_patients_deduplicated": ((), ("patient_id", "is_current")),
    "int_episodes_deduplicated": (("episode_id",),
                                  ("episode_lifecycle_status", "patient_id",
                                   "episode_start_date")),
    "int_admissions_deduplicated": (("admission_id",), ("patient_id", "admission_date")),
    "int_discharges_deduplicated": (("discharge_id",), ("discharge_date",)),
    "int_census_deduplicated": (("census_id",), ("census_date", "facility_daily_census")),
    "int_referrals_deduplicated": (("referral_id",), ("referral_date",)),
    "int_referral_to_admission_funnel": (("referral_id",), ("funnel_stage", "referral_date")),
    "int_facilities_deduplicated": (("facility_id",), ("facility_name",)),
    "int_staff_deduplicated": (("staff_id",), ("discipline",)),
    "int_visits_deduplicated": (("visit_id",), ("visit_date", "discipline",
                                                "has_time_anomaly", "has_mileage_anomaly")),
    "int_billing_deduplicated": (("claim_id",), ("billed_amount", "payment_rate",
                                                 "has_date_anomaly", "service_from_date")),
    "int_budget_deduplicated": (("budget_id",), ("budget_date", "revenue_budget",
                                                 "margin_pct")),
    "int_budget_unpivoted": ((), ("budget_id", "metric_name", "metric_value")),
}

# Declared rules of the marts: (columns unique and not null, columns not null only).
MART_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "dim_date": (("pk_date", "date_day"), ("month_start_date", "year_number")),
    "dim_patients": (("pk_patient", "patient_id"), ("first_name", "last_name", "status")),
    "dim_facilities": (("pk_facility", "facility_id"), ("facility_name", "status")),
    "dim_staff": (("pk_staff", "staff_id"), ("discipline", "status")),
    "fact_census": (("pk_census", "census_id"), ("census_date", "patient_id")),
    "fact_admissions": (("pk_admission", "admission_id"), ("admission_date", "patient_id")),
    "fact_discharges": (("pk_discharge", "discharge_id"), ("discharge_date",)),
    "fact_referrals": (("pk_referral", "referral_id"), ("referral_date", "is_converted")),
    "fact_episodes": (("pk_episode", "episode_id"), ("patient_id",)),
    "fact_visits": (("pk_visit", "visit_id"), ("visit_date",)),
    "fact_billing": (("pk_billing", "claim_id"), ("billed_amount",)),
    "fact_budget": (("pk_budget", "budget_id"), ("budget_date",)),
}

# Declared rules of staged clinical tables and of seeds, which not every warehouse has.
OPTIONAL_RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "stg_diagnoses": (("diagnosis_id",), ()),
    "stg_care_plans": (("care_plan_id",), ()),
    "stg_clinical_assessments": (("assessment_id",), ()),
    "stg_seed_patients": (("patient_id",), ("_row_hash",)),
    "stg_seed_facilities": (("facility_id",), ("_row_hash",)),
    "stg_seed_staff": (("staff_id",), ("_row_hash",)),
    "stg_seed_admissions": (("admission_id",), ("_row_hash",)),
    "stg_seed_episodes": (("episode_id",), ("_row_hash",)),
    "stg_seed_visits": (("visit_id",), ("_row_hash",)),
    "int_seed_patients_deduplicated": (("patient_id",), ("_hash_key",)),
    "int_seed_facilities_deduplicated": (("facility_id",), ("_hash_key",)),
    "int_seed_staff_deduplicated": (("staff_id",), ("_hash_key",)),
    "int_seed_admissions_deduplicated": (("admission_id",), ("_hash_key",)),
    "int_seed_episodes_deduplicated": (("episode_id",), ("_hash_key",)),
    "int_seed_visits_deduplicated": (("visit_id",), ("_hash_key",)),
}

# Accepted values: (table, column) -> allowed values.
EPISODE_LIFECYCLES = ("ACTIVE", "DISCHARGED", "REVOKED", "PENDING", "CLOSED", "EXPIRED")
FUNNEL_STAGES = ("CONVERTED", "DECLINED", "PENDING", "ACCEPTED", "CANCELLED", "WITHDRAWN")

ACCEPTED_VALUES = (
    ("int_episodes_deduplicated", "episode_lifecycle_status", EPISODE_LIFECYCLES),
    ("int_referral_to_admission_funnel", "funnel_stage", FUNNEL_STAGES),
    ("fact_referrals", "is_converted", ("true", "false")),
)

# Facts whose patient_id must exist in dim_patients.
PATIENT_REFERENCES = ("fact_census", "fact_admissions")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_counts(tables: Mapping[str, DataFrame],
                    rules: Mapping[str, tuple[tuple[str, ...], tuple[str, ...]]]) -> DataFrame:
    """Failure counts of declared unique and not-null rules, one row per rule."""
    parts = []
    for model, (unique_cols, not_null_only) in rules.items():
        if model not in tables:
            continue
        parts.append(key_check_counts(tables[model], model,
                                      not_null=[*unique_cols, *not_null_only],
                                      unique=unique_cols))
    return _union(parts)


def staging_key_checks(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Not-null and unique rules on the key of every staged table (24 rows)."""
    parts = []
    for raw in STAGED_KEY_TABLES:
        key = RAW_KEYS[raw]
        parts.append(key_check_counts(staged[raw], "stg_" + raw[len("raw_"):],
                                      not_null=[key], unique=[key]))
    return _union(parts)


def accepted_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows outside the accepted list of each rule on ``tables``, zeros included; NULL passes."""
    parts = []
    for model, column, values in ACCEPTED_VALUES:
        if model in tables:
            outside = ~F.col(column).cast("string").isin(list(values))  # NULL for NULL
            parts.append(row_count_rule(tables[model].where(outside), model, column,
                                        "accepted_values"))
    return _union(parts)


def accepted_value_failures(episodes: DataFrame, funnel: DataFrame,
                            fact_referrals: DataFrame) -> DataFrame:
    """Each value outside its accepted list with its row count; NULL passes."""
    checks = [
        ("episodes_enriched", "episode_lifecycle_status", episodes, EPISODE_LIFECYCLES),
        ("referral_admission_funnel", "funnel_stage", funnel, FUNNEL_STAGES),
        ("fact_referrals", "is_converted",
         fact_referrals.withColumn("is_converted", F.col("is_converted").cast("string")),
         ("true", "false")),
    ]
    parts = [check_accepted_values(df, col, values).select(
                 F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                 F.col(col).cast("string").alias("value"), F.col("n").cast("bigint"))
             for model, col, df, values in checks]
    return _union(parts)


def relationship_failures(facts: Mapping[str, DataFrame], dim_patients: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL patient_id is missing from the patient dimension."""
    parts = [check_relationships(facts[f], "patient_id", dim_patients, "patient_id")
             .agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(f).alias("model"), F.lit("patient_id").alias("column_name"),
                     F.col("failures").cast("bigint"))
             for f in PATIENT_REFERENCES]
    return _union(parts)


def check_current_patients_in_dim(history: DataFrame, dim: DataFrame) -> DataFrame:
    """Current patients of the history missing from the dimension (``NOT IN``)."""
    current = history.where(F.col("is_current"))
    return keys_not_in(current, dim, "patient_id").select("patient_id")


def check_budget_unpivot_complete(targets: DataFrame, long: DataFrame,
                                  expected: int = 10) -> DataFrame:
    """Budgets whose long form has other than ``expected`` rows, or none."""
    counts = long.groupBy(F.col("budget_id").alias("_bid")).agg(
        F.count(F.lit(1)).alias("unpivot_rows"))
    joined = targets.join(counts, targets["budget_id"] == counts["_bid"], "left")
    return joined.where(F.col("unpivot_rows").isNull()
                        | (F.col("unpivot_rows") != expected)).select(
        "budget_id", F.col("unpivot_rows").cast("bigint"),
        F.lit(expected).cast("int").alias("expected_metrics"))


def check_census_counts_sum(census_mix: DataFrame) -> DataFrame:
    """Census rows whose four level counts miss the facility-day total."""
    loc_sum = (F.col("facility_routine_count") + F.col("facility_continuous_count")
               + F.col("facility_respite_count") + F.col("facility_gip_count"))
    return census_mix.where(loc_sum != F.col("facility_daily_census")).select(
        "census_date", "facility_id", loc_sum.cast("bigint").alias("loc_sum"),
        "facility_daily_census")


def check_funnel_matches_referrals(funnel: DataFrame, referrals: DataFrame) -> DataFrame:
    """Funnel rows whose referral is missing from the referrals table."""
    return find_orphans(funnel, referrals, "referral_id").select("referral_id", "funnel_stage")


def check_no_episodes_lost(episodes: DataFrame, fact_episodes: DataFrame) -> DataFrame:
    """Episodes missing from the episodes fact (``NOT IN``)."""
    return keys_not_in(episodes, fact_episodes, "episode_id").select("episode_id")


def check_no_negative_billing(billing: DataFrame) -> DataFrame:
    """Claims whose billed or paid amount is negative."""
    return billing.where((F.col("billed_amount") < 0) | (F.col("paid_amount") < 0)).select(
        "claim_id", "billed_amount", "paid_amount", "adjustment_amount")


def row_count_rule(df: DataFrame, model: str, column: str, check: str) -> DataFrame:
    """A rule whose failures are the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("bigint"))
