"""Intermediate layer: latest versions, history, enrichment and derived measures.

Every model starts from a staged table. Except for the patient history, each
keeps one row per natural key, its latest version. Models keep ``_loaded_at``
and ``_row_hash``, those behind facts ``modified_date`` too, and drop the other
landing columns. Derived values read the
staged (uncleaned) inputs of the same row, so rates and margins use raw
amounts while the stored amounts are clamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import age_exact, boundary_minutes, day_gap, open_duration, valid_age
from tidewell.functions.numeric import (
    absolute_rounded,
    clamp_rounded,
    daily_rate,
    guarded_ratio,
    null_out_of_range,
    round_half_up,
)
from tidewell.functions.text import full_name, standardize_zip, true_or_false
from tidewell.operators.joins import attach_group_metrics, enrich_with_fallback, join_latest
from tidewell.operators.reshape import category_mix, unpivot_metrics
from tidewell.operators.versions import latest_per_key, scd2_history, version_order

LEVELS_OF_CARE = ("ROUTINE", "CONTINUOUS", "RESPITE", "GIP")

def _effective_from():
    """Start of a version's validity: its creation stamp, else its landing time."""
    return F.coalesce(F.col("created_date"), F.col("_loaded_at"))


def _lookup_order(key: str):
    """Newest row of a lookup table: modified date first, then landing time."""
    return version_order(tiebreak=(key, "_row_hash"))


def patient_history(stg_patients: DataFrame, as_of) -> DataFrame:
    """Every version of every patient with validity intervals.

    Versions are numbered from the newest; ``effective_from`` is the creation
    stamp (or landing time), ``effective_to`` the next newer version's start.
    Adds the full name, exact age and validated age, and repairs the ZIP code.
    Identity numbers, addresses, phones and contacts are dropped.
    """
    h = scd2_history(stg_patients, "patient_id", _effective_from())
    age = age_exact("date_of_birth", as_of)
    return h.select(
        "patient_id", "version_number", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "date_of_birth", age.alias("age"), valid_age(age).alias("age_validated"),
        "gender", "primary_diagnosis_code", "primary_diagnosis_desc", "payer_type",
        "payer_name", "medicare_id", "medicaid_id", "city", "state",
        standardize_zip("zip_code").alias("zip_code"), "county", "attending_physician_npi",
        "attending_physician_name", "status", "effective_from", "effective_to",
        "is_current", "_loaded_at", "_row_hash")


def facilities_latest(stg_facilities: DataFrame) -> DataFrame:
    """Latest version of each facility."""
    return latest_per_key(stg_facilities, "facility_id").select(
        "facility_id", "facility_name", "facility_type", "npi", "ccn", "city", "state",
        "zip_code", "county", "region", "total_bed_capacity", "ipu_bed_capacity", "status",
        _effective_from().alias("effective_from"), "_loaded_at", "_row_hash")


def staff_latest(stg_staff: DataFrame) -> DataFrame:
    """Latest version of each clinician, with full name."""
    return latest_per_key(stg_staff, "staff_id").select(
        "staff_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "discipline", "role", "npi", "facility_id", "hire_date", "termination_date",
        "status", _effective_from().alias("effective_from"), "_loaded_at", "_row_hash")


def admissions_latest(stg_admissions: DataFrame) -> DataFrame:
    """Latest version of each admission, without the care team."""
    return latest_per_key(stg_admissions, "admission_id").select(
        "admission_id", "patient_id", "episode_id", "facility_id", "referral_id",
        "admission_date", "admission_type", "admission_source", "level_of_care",
        "service_type", "primary_diagnosis_code", "status", "modified_date", "_loaded_at", "_row_hash")


def discharges_latest(stg_discharges: DataFrame) -> DataFrame:
    """Latest version of each discharge; length of stay is the source's."""
    return latest_per_key(stg_discharges, "discharge_id").select(
        "discharge_id", "patient_id", "episode_id", "admission_id", "facility_id",
        "discharge_date", "discharge_reason", "discharge_disposition", "length_of_stay",
        "final_level_of_care", "death_date", "death_location", "status", "modified_date", "_loaded_at",
        "_row_hash")


def referrals_latest(stg_referrals: DataFrame) -> DataFrame:
    """Latest version of each referral with days to each milestone and flags."""
    return latest_per_key(stg_referrals, "referral_id").select(
        "referral_id", "patient_id", "referral_date", "referral_source",
        "referral_source_type", "referring_physician_npi", "referring_physician_name",
        "referring_facility_name", "referral_status", "referral_outcome",
        "converted_to_admission_id", "conversion_date", "decline_reason", "pending_reason",
        "contact_date", "evaluation_date", "facility_id", "primary_diagnosis_code",
        "payer_type",
        day_gap("referral_date", "contact_date").alias("days_to_contact"),
        day_gap("referral_date", "evaluation_date").alias("days_to_evaluation"),
        day_gap("referral_date", "conversion_date").alias("days_to_conversion"),
        F.col("converted_to_admission_id").isNotNull().alias("is_converted"),
        true_or_false(F.col("referral_status") == "PENDING").alias("is_pending"),
        F.col("referral_status").alias("status"), "modified_date", "_loaded_at", "_row_hash")


def referral_funnel(stg_referrals: DataFrame, stg_admissions: DataFrame) -> DataFrame:
    """How far each referral got toward admission, and how long each step took.

    The matched admission is the newest admission row (any version) that names
    the referral, so a referral counts as converted when an admission points
    back at it, whatever the referral itself says.
    """
    ref = latest_per_key(stg_referrals, "referral_id")
    adm = stg_admissions.withColumn("_matched", F.lit(True))
    joined = join_latest(
        ref, adm, "referral_id", "referral_id",
        {"admission_id": "admission_id", "episode_id": "episode_id",
         "admission_date": "admission_date", "admission_type": "admission_type",
         "level_of_care": "level_of_care", "status": "admission_status",
         "_matched": "_matched"},
        _lookup_order("admission_id"))
    converted = true_or_false(F.col("_matched"))
    declined = true_or_false(F.col("referral_outcome") == "DECLINED")
    pending = true_or_false(F.col("referral_status") == "PENDING")
    return joined.select(
        "referral_id", "patient_id", "referral_date", "referral_source",
        "referral_source_type", "referring_physician_npi", "referring_physician_name",
        "referring_facility_name", "referral_status", "referral_outcome", "facility_id",
        "primary_diagnosis_code", "payer_type", "contact_date", "evaluation_date",
        "conversion_date", "decline_reason", "pending_reason", "admission_id", "episode_id",
        "admission_date", "admission_type", "level_of_care", "admission_status",
        day_gap("referral_date", "contact_date").alias("days_to_contact"),
        day_gap("referral_date", "evaluation_date").alias("days_to_evaluation"),
        day_gap("referral_date", "conversion_date").alias("days_to_conversion"),
        day_gap("referral_date", "admission_date").alias("days_referral_to_admission"),
        F.col("contact_date").isNotNull().alias("is_contacted"),
        F.col("evaluation_date").isNotNull().alias("is_evaluated"),
        converted.alias("is_converted"), pending.alias("is_pending"),
        declined.alias("is_declined"),
        F.when(converted, F.lit("CONVERTED")).when(declined, F.lit("DECLINED"))
         .when(pending, F.lit("PENDING")).otherwise(F.col("referral_status"))
         .alias("funnel_stage"),
        "_loaded_at", "_row_hash")


EPISODE_COLUMNS = (
    "episode_id", "patient_id", "facility_id", "episode_start_date", "episode_end_date",
    "episode_type", "benefit_period", "certification_start_date", "certification_end_date",
    "recertification_date", "level_of_care", "primary_diagnosis_code",
    "primary_diagnosis_desc", "payer_type", "payer_name", "election_date", "revocation_date",
)


def episodes_latest(stg_episodes: DataFrame, as_of) -> DataFrame:
    """Latest version of each episode with length of stay and active flag."""
    return latest_per_key(stg_episodes, "episode_id").select(
        *EPISODE_COLUMNS,
        open_duration("episode_start_date", "episode_end_date", as_of).alias("length_of_stay"),
        true_or_false(F.col("episode_end_date").isNull() & (F.col("status") == "ACTIVE"))
        .alias("is_active"),
        "status", "modified_date", "_loaded_at", "_row_hash")


def episodes_enriched(stg_episodes: DataFrame, stg_admissions: DataFrame,
                      stg_discharges: DataFrame, as_of) -> DataFrame:
    """Each episode's latest version with its admission, discharge and lifecycle.

    The admission and the discharge are the newest rows (any version) naming
    the episode. The lifecycle is DISCHARGED when that discharge has a date,
    else ACTIVE when the episode is open and active, else REVOKED when it has a
    revocation date, else the episode's status.
    """
    ep = episodes_latest(stg_episodes, as_of).withColumn(
        "certification_days", day_gap("certification_start_date", "certification_end_date"))
    ep = join_latest(
        ep, stg_admissions.withColumn("_has", F.lit(True)), "episode_id", "episode_id",
        {"admission_id": "admission_id", "admission_date": "admission_date",
         "admission_type": "admission_type", "admission_source": "admission_source",
         "_has": "_has_admission"},
        _lookup_order("admission_id"))
    ep = join_latest(
        ep, stg_discharges.withColumn("_has", F.lit(True)), "episode_id", "episode_id",
        {"discharge_id": "discharge_id", "discharge_date": "discharge_date",
         "discharge_reason": "discharge_reason",
         "discharge_disposition": "discharge_disposition", "_has": "_has_discharge"},
        _lookup_order("discharge_id"))
    lifecycle = (F.when(F.col("discharge_date").isNotNull(), F.lit("DISCHARGED"))
                  .when(F.col("is_active"), F.lit("ACTIVE"))
                  .when(F.col("revocation_date").isNotNull(), F.lit("REVOKED"))
                  .otherwise(F.col("status")))
    return ep.select(
        *EPISODE_COLUMNS, "length_of_stay", "certification_days", "admission_id",
        "admission_date", "admission_type", "admission_source", "discharge_id",
        "discharge_date", "discharge_reason", "discharge_disposition",
        lifecycle.alias("episode_lifecycle_status"), "is_active",
        true_or_false(F.col("_has_admission")).alias("has_admission"),
        true_or_false(F.col("_has_discharge")).alias("has_discharge"),
        "status", "modified_date", "_loaded_at", "_row_hash")


def visits_enriched(stg_visits: DataFrame, stg_staff: DataFrame) -> DataFrame:
    """Each visit's latest version with staff name and role, durations and flags.

    A missing discipline is taken from the newest staff row. Minutes count
    clock-minute boundaries and exist only when the visit ends after it starts;
    mileage outside 0 to 500 is blanked and flagged.
    """
    visits = latest_per_key(stg_visits, "visit_id")
    staff = stg_staff.withColumn("_staff_name", full_name("first_name", "last_name"))
    v = join_latest(visits, staff, "staff_id", "staff_id",
                    {"_staff_name": "staff_name", "role": "staff_role",
                     "discipline": "_staff_discipline"},
                    _lookup_order("staff_id"))
    start, end = F.col("visit_start_time"), F.col("visit_end_time")
    minutes = F.when(start.isNotNull() & end.isNotNull() & (end > start),
                     boundary_minutes(start, end))
    raw_miles = F.col("mileage")
    return v.select(
        "visit_id", "patient_id", "episode_id", "staff_id", "staff_name",
        F.coalesce(F.col("discipline"), F.col("_staff_discipline")).alias("discipline"),
        "staff_role", "facility_id", "visit_date", "visit_start_time", "visit_end_time",
        minutes.alias("visit_duration_minutes"),
        round_half_up(minutes.cast("decimal(20,0)") / 60, 2).alias("visit_duration_hours"),
        true_or_false(end < start).alias("has_time_anomaly"),
        "visit_type", "visit_status",
        null_out_of_range(raw_miles, 0, 500, 1).alias("mileage"),
        true_or_false((raw_miles < 0) | (raw_miles > 500)).alias("has_mileage_anomaly"),
        "modified_date", "_loaded_at", "_row_hash")


def billing_enriched(stg_claims: DataFrame, stg_episodes: DataFrame,
                     latest_episode: bool = False) -> DataFrame:
    """Each claim's latest version with its episode, cleaned amounts, rates and flags.

    By default a claim is joined to every episode row with its ``episode_id``,
    repeats included, so an episode with several versions repeats the claim.
    ``latest_episode=True`` joins only the episode's newest version and keeps
    one row per claim. Stored amounts are clamped at zero (the adjustment made
    absolute); rates divide the raw signed amounts by the raw billed amount.
    """
    claims = latest_per_key(stg_claims, "claim_id")
    episodes = stg_episodes
    if latest_episode:
        episodes = latest_per_key(stg_episodes.where(F.col("episode_id").isNotNull()),
                                  "episode_id")
    joined = enrich_with_fallback(
        claims, episodes, "episode_id",
        fill={"level_of_care": "level_of_care", "payer_type": "payer_type"},
        carry={"episode_start_date": "episode_start_date",
               "episode_end_date": "episode_end_date"})
    billed, paid, adjust = F.col("billed_amount"), F.col("paid_amount"), F.col("adjustment_amount")
    # hcpcs_code is carried only when the landed claims deliver it.
    hcpcs = ["hcpcs_code"] if "hcpcs_code" in claims.columns else []
    days_to_payment = day_gap("submission_date", "payment_date")
    return joined.select(
        "claim_id", "patient_id", "episode_id", "facility_id", "claim_type", "claim_status",
        "service_from_date", "service_to_date",
        day_gap("service_from_date", "service_to_date").alias("service_days"),
        "level_of_care", "revenue_code", *hcpcs,
        clamp_rounded(billed, 2).alias("billed_amount"),
        clamp_rounded("allowed_amount", 2).alias("allowed_amount"),
        clamp_rounded(paid, 2).alias("paid_amount"),
        absolute_rounded(adjust, 2).alias("adjustment_amount"),
        guarded_ratio(paid, billed).alias("payment_rate"),
        guarded_ratio(adjust, billed).alias("adjustment_rate"),
        "payer_type", "payer_name", "submission_date", "payment_date",
        days_to_payment.alias("days_to_payment"),
        true_or_false(days_to_payment < 0).alias("has_date_anomaly"),
        "denial_reason_code", F.col("denial_reason_code").isNotNull().alias("is_denied"),
        "episode_start_date", "episode_end_date", "modified_date", "_loaded_at", "_row_hash")


def census_latest(stg_census: DataFrame) -> DataFrame:
    """Latest version of each census row, without bed, room and unit."""
    return latest_per_key(stg_census, "census_id").select(
        "census_id", "census_date", "patient_id", "episode_id", "facility_id",
        "level_of_care", "service_type", "payer_type", "payer_name",
        "attending_physician_npi", "primary_nurse_id", "status", "modified_date", "_loaded_at", "_row_hash")


def census_facility_mix(census: DataFrame) -> DataFrame:
    """Each row of ``census_latest`` with its facility-day totals and level mix.

    Per ``census_date`` and ``facility_id``: rows in total (patient-days, any
    status) and, for each level of care, the rows at exactly that staged level
    and their share of the total. Other or NULL levels count only in the
    total; rows missing the date or the facility get NULL metrics.
    """
    aggs, shares = category_mix("level_of_care", LEVELS_OF_CARE, "facility_daily_census",
                                "facility_{}_count", "facility_{}_pct")
    out = attach_group_metrics(census, ["census_date", "facility_id"], aggs, shares)
    counts = ["facility_daily_census"] + [f"facility_{v.lower()}_count" for v in LEVELS_OF_CARE]
    pcts = [f"facility_{v.lower()}_pct" for v in LEVELS_OF_CARE]
    return out.select(*census.columns, *counts, *pcts)


BUDGET_IDS = ("budget_id", "facility_id", "budget_year", "budget_month", "budget_date")


def budget_targets(stg_budget: DataFrame) -> DataFrame:
    """Latest budget per facility-month, negative targets zeroed and rounded.

    ``net_margin_budget`` and ``margin_pct`` are computed from the raw revenue
    and expense targets, not the clamped ones.
    """
    b = latest_per_key(stg_budget, "budget_id")
    rev, exp = F.col("revenue_budget"), F.col("expense_budget")
    return b.select(
        *BUDGET_IDS,
        clamp_rounded("adc_budget", 2).alias("adc_budget"),
        clamp_rounded("admissions_budget", 0).alias("admissions_budget"),
        clamp_rounded("discharges_budget", 0).alias("discharges_budget"),
        clamp_rounded("referrals_budget", 0).alias("referrals_budget"),
        clamp_rounded(rev, 2).alias("revenue_budget"),
        clamp_rounded(exp, 2).alias("expense_budget"),
        clamp_rounded("fte_budget", 2).alias("fte_budget"),
        round_half_up(rev - exp, 2).alias("net_margin_budget"),
        guarded_ratio(rev - exp, rev).alias("margin_pct"),
        "modified_date", "_loaded_at", "_row_hash")


BUDGET_METRICS = (
    "adc_budget", "admissions_budget", "discharges_budget", "referrals_budget",
    "revenue_budget", "expense_budget", "fte_budget", "net_margin_budget", "margin_pct",
    "revenue_per_patient_day",
)


def budget_metrics_long(stg_budget: DataFrame) -> DataFrame:
    """Budget targets in long form: up to ten metric rows per budget, as doubles.

    The three count targets are zeroed when negative but not rounded; revenue
    per patient day divides revenue by ADC times the days in the month. A NULL
    value produces no row.
    """
    b = latest_per_key(stg_budget, "budget_id")
    rev, exp, adc = F.col("revenue_budget"), F.col("expense_budget"), F.col("adc_budget")

    def zeroed(c):
        return F.when(F.col(c) < 0, F.lit(0)).otherwise(F.col(c))

    wide = b.select(
        *BUDGET_IDS,
        clamp_rounded(adc, 2).alias("adc_budget"),
        zeroed("admissions_budget").alias("admissions_budget"),
        zeroed("discharges_budget").alias("discharges_budget"),
        zeroed("referrals_budget").alias("referrals_budget"),
        clamp_rounded(rev, 2).alias("revenue_budget"),
        clamp_rounded(exp, 2).alias("expense_budget"),
        clamp_rounded("fte_budget", 2).alias("fte_budget"),
        F.round(rev - exp, 2).alias("net_margin_budget"),
        guarded_ratio(rev - exp, rev).alias("margin_pct"),
        daily_rate(rev, adc, "budget_date").alias("revenue_per_patient_day"),
        "_loaded_at", "_row_hash")
    long = unpivot_metrics(wide, [*BUDGET_IDS, "_loaded_at", "_row_hash"], BUDGET_METRICS)
    return long.select(*BUDGET_IDS, "metric_name", "metric_value", "_loaded_at", "_row_hash")
