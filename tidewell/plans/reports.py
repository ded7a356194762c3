"""Operational reports over the intermediate tables.

Monthly rollups, budget comparison, point-in-time lookup, referential
integrity and approximate distinct counts and quantiles. Each is a grouped
aggregation with a partial (map-side) step, so hot groups are combined before
the shuffle and the shuffled data is one row per group per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import month_start
from tidewell.functions.numeric import clamp_rounded, guarded_ratio, round_half_up
from tidewell.operators.versions import latest_per_key
from tidewell.plans.settings import ts_literal
from tidewell.sources.schemas import RAW_KEYS

# (child raw table, reference column, parent raw table)
FOREIGN_KEYS = (
    ("raw_admissions", "patient_id", "raw_patients"),
    ("raw_admissions", "episode_id", "raw_episodes"),
    ("raw_admissions", "referral_id", "raw_referrals"),
    ("raw_census", "patient_id", "raw_patients"),
    ("raw_census", "episode_id", "raw_episodes"),
    ("raw_census", "facility_id", "raw_facilities"),
    ("raw_visits", "patient_id", "raw_patients"),
    ("raw_visits", "episode_id", "raw_episodes"),
    ("raw_visits", "staff_id", "raw_staff"),
    ("raw_billing_claims", "episode_id", "raw_episodes"),
    ("raw_discharges", "episode_id", "raw_episodes"),
    ("raw_discharges", "admission_id", "raw_admissions"),
    ("raw_referrals", "converted_to_admission_id", "raw_admissions"),
    ("raw_staff", "facility_id", "raw_facilities"),
)


def orphan_foreign_keys(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference column: rows checked, NULL references and orphans.

    Children are the latest version of each key; parents are every key value
    of the parent table. Each child table is deduplicated once, and its rows are
    counted per referenced value before they meet the parents, so NULLs and busy
    parents reach the join as one row each.
    """
    rule = ["child_table", "column_name", "parent_table"]
    spark = next(iter(raws.values())).sparkSession
    counts = spark.createDataFrame(FOREIGN_KEYS, ", ".join(f"{c} string" for c in rule)).select(
        *rule, F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    for child in dict.fromkeys(c for c, _, _ in FOREIGN_KEYS):
        references = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"),
                     F.col(column).alias("value"))
            for table, column, parent in FOREIGN_KEYS if table == child])
        counts = counts.unionByName(
            latest_per_key(raws[child], RAW_KEYS[child])
            .select(F.lit(child).alias("child_table"), F.inline(references))
            .groupBy(*rule, "value").agg(F.count(F.lit(1)).alias("n")))
    keys = None
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        own = raws[parent].select(F.lit(parent).alias("parent_table"),
                                  F.col(RAW_KEYS[parent]).alias("value")).distinct()
        keys = own if keys is None else keys.unionByName(own)
    joined = counts.join(keys.withColumn("found", F.lit(True)), ["parent_table", "value"], "left")
    missing = F.col("value").isNotNull() & F.col("found").isNull()
    return joined.groupBy(*rule).agg(
        F.sum("n").alias("checked"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_refs"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("orphans"))


def facility_monthly_adc_vs_budget(targets: DataFrame, census: DataFrame) -> DataFrame:
    """Actual average daily census of each budgeted facility-month against its target.

    ``census`` holds the latest census rows; each row is one patient-day.
    """
    days = (census.where(F.col("census_date").isNotNull() & F.col("facility_id").isNotNull())
            .groupBy(F.col("facility_id").alias("_fac"),
                     F.year("census_date").alias("_year"),
                     F.month("census_date").alias("_month"))
            .agg(F.count(F.lit(1)).alias("_patient_days")))
    joined = targets.join(days, (targets["facility_id"] == days["_fac"])
                          & (targets["budget_year"] == days["_year"])
                          & (targets["budget_month"] == days["_month"]), "left")
    month = F.col("budget_month")
    first_day = F.when(month.between(1, 12), F.make_date(F.col("budget_year"), month, F.lit(1)))
    days_in_month = F.dayofmonth(F.last_day(first_day))
    patient_days = F.coalesce(F.col("_patient_days"), F.lit(0)).cast("bigint")
    actual = round_half_up(patient_days.cast("decimal(20,0)") / days_in_month, 2)
    return joined.select(
        "budget_id", "facility_id", "budget_year", "budget_month", "adc_budget",
        patient_days.alias("patient_days"), days_in_month.alias("days_in_month"),
        actual.alias("actual_adc"),
        (actual - F.col("adc_budget")).cast("decimal(18,2)").alias("adc_variance"))


def referral_conversion_by_source_month(funnel: DataFrame) -> DataFrame:
    """Referrals, conversions, declines and pending per source type and month."""
    return (funnel.groupBy("referral_source_type",
                           month_start("referral_date").alias("referral_month"))
            .agg(F.count(F.lit(1)).alias("referrals"),
                 F.count_if(F.col("is_converted")).alias("converted"),
                 F.count_if(F.col("is_declined")).alias("declined"),
                 F.count_if(F.col("is_pending")).alias("pending"))
            .withColumn("conversion_rate",
                        round_half_up(F.col("converted").cast("decimal(20,0)")
                                      / F.col("referrals"), 2)))


def visit_hours_by_staff_month(visits: DataFrame) -> DataFrame:
    """Visits, completed visits, minutes, hours and mileage per clinician and month."""
    return (visits.groupBy("staff_id", month_start("visit_date").alias("visit_month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(F.col("visit_status") == "COMPLETED").alias("completed"),
                 F.coalesce(F.sum("visit_duration_minutes"), F.lit(0)).cast("bigint")
                 .alias("total_minutes"),
                 F.coalesce(F.sum("mileage"), F.lit(0)).cast("decimal(18,1)")
                 .alias("total_mileage"),
                 F.count_if(F.col("has_time_anomaly") | F.col("has_mileage_anomaly"))
                 .alias("anomalies"))
            .select("staff_id", "visit_month", "visits", "completed", "total_minutes",
                    round_half_up(F.col("total_minutes").cast("decimal(20,0)") / 60, 2)
                    .alias("total_hours"), "total_mileage", "anomalies"))


def billing_collections_by_payer_month(claims: DataFrame) -> DataFrame:
    """Claims, billed and paid totals, denials and collection rate per payer and month.

    ``claims`` holds the latest staged claim rows; amounts are clamped at zero
    and rounded before they are summed.
    """
    return (claims.groupBy("payer_type",
                           month_start("submission_date").alias("submission_month"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.coalesce(F.sum(clamp_rounded("billed_amount", 2)), F.lit(0))
                 .cast("decimal(18,2)").alias("billed_total"),
                 F.coalesce(F.sum(clamp_rounded("paid_amount", 2)), F.lit(0))
                 .cast("decimal(18,2)").alias("paid_total"),
                 F.count_if(F.col("denial_reason_code").isNotNull()).alias("denied"))
            .select("payer_type", "submission_month", "claims", "billed_total", "paid_total",
                    "denied", guarded_ratio("paid_total", "billed_total")
                    .alias("collection_rate")))


def patients_valid_at(history: DataFrame, at) -> DataFrame:
    """History versions whose validity interval contains the instant ``at``."""
    at_col = ts_literal(at)
    valid = (F.col("effective_from") <= at_col) & (
        F.col("effective_to").isNull() | (at_col < F.col("effective_to")))
    return history.where(valid).select(
        "patient_id", "version_number", "full_name", "date_of_birth", "age_validated",
        "status", "zip_code", "effective_from", "effective_to", "is_current")


def census_distinct_patients_approx(census: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Patient-days and an approximate count of distinct patients per facility-month.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per group per task however many rows a facility has.
    """
    return (census.where(F.col("census_date").isNotNull() & F.col("facility_id").isNotNull())
            .groupBy("facility_id", month_start("census_date").alias("census_month"))
            .agg(F.count(F.lit(1)).alias("patient_days"),
                 F.approx_count_distinct("patient_id", rsd).cast("double")
                 .alias("distinct_patients")))


def length_of_stay_quantiles_approx(episodes: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Closed episodes per facility with approximate median and 90th percentile stay."""
    closed = episodes.where(F.col("episode_start_date").isNotNull()
                            & F.col("episode_end_date").isNotNull())
    los = F.datediff("episode_end_date", "episode_start_date")
    return (closed.groupBy("facility_id")
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.percentile_approx(los, 0.5, accuracy).cast("double").alias("los_p50"),
                 F.percentile_approx(los, 0.9, accuracy).cast("double").alias("los_p90")))
