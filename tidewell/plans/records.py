"""Reports that follow records through time: care events, patient versions, visits, claims.

Each job takes ``(spark, raw_dir)``. Records with versions count as their latest one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.functions.numeric import clamp_rounded
from tidewell.functions.text import clean_code
from tidewell.operators.linkage import match_records
from tidewell.operators.timeline import join_as_of, number_events, overlapping_pairs
from tidewell.operators.versions import latest_per_key
from tidewell.plans.staging import staged
from tidewell.sources.readers import read_raw
from tidewell.sources.schemas import RAW_KEYS

# Events of a patient's care, in the order in which those of one day count.
CARE_EVENTS = (
    ("REFERRAL", "raw_referrals", "referral_date"),
    ("ADMISSION", "raw_admissions", "admission_date"),
    ("EPISODE_START", "raw_episodes", "episode_start_date"),
    ("VISIT", "raw_visits", "visit_date"),
    ("EPISODE_END", "raw_episodes", "episode_end_date"),
    ("DISCHARGE", "raw_discharges", "discharge_date"),
    ("DEATH", "raw_discharges", "death_date"),
)

# Values that the patient history keeps.
PATIENT_VALUES = (
    "first_name", "last_name", "date_of_birth", "gender", "primary_diagnosis_code",
    "primary_diagnosis_desc", "payer_type", "payer_name", "medicare_id", "medicaid_id", "city",
    "state", "zip_code", "county", "attending_physician_npi", "attending_physician_name", "status",
)


def _latest(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return latest_per_key(read_raw(spark, raw_dir, table), RAW_KEYS[table])


def patient_care_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every patient's referrals, admissions, episodes, completed visits and discharges in order."""
    dates: dict[str, list] = {}
    for order, (event, table, date) in enumerate(CARE_EVENTS):
        dates.setdefault(table, []).append(F.struct(
            F.lit(order).alias("event_order"), F.lit(event).alias("event_type"),
            F.col(date).alias("event_date")))
    parts = []
    for table, events in dates.items():
        rows = _latest(spark, raw_dir, table).where("patient_id is not null")
        if table == "raw_visits":
            rows = rows.where(clean_code("visit_status") == "COMPLETED")
        parts.append(rows.select("patient_id", F.col(RAW_KEYS[table]).alias("record_id"),
                                 "facility_id", F.inline(F.array(*events))))
    events = reduce(DataFrame.unionByName, parts).where("event_date is not null")
    return number_events(events, "patient_id", "event_date", ["event_order", "record_id"],
                         ["event_date"]).select(
        "patient_id", "event_number", "event_date", "event_type", "record_id", "facility_id",
        F.datediff("event_date", "previous.event_date").alias("days_since_previous"),
        F.datediff("event_date", "first.event_date").alias("days_since_first"))


def patient_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which value of a patient's record changed, from what to what, between which versions."""
    versions = staged(spark, raw_dir, "raw_patients").dropDuplicates(
        ["patient_id", "modified_date", "_loaded_at"])
    numbered = number_events(versions, "patient_id", "modified_date", ["_loaded_at"], PATIENT_VALUES)
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"previous.{c}").cast("string").alias("old_value"),
                                 F.col(c).cast("string").alias("new_value"))
                        for c in PATIENT_VALUES])
    return (numbered.where("event_number > 1")
            .select("patient_id", F.col("event_number").alias("to_version"), F.inline(changes),
                    F.col("_loaded_at").alias("loaded_at"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def claims_with_patient_as_of_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each claim with the patient's payer and status as recorded on the service date."""
    claims = _latest(spark, raw_dir, "raw_billing_claims").select(
        "claim_id", "patient_id", "service_from_date",
        clean_code("payer_type").alias("claim_payer_type"))
    patients = read_raw(spark, raw_dir, "raw_patients").select(
        "patient_id", clean_code("payer_type").alias("patient_payer_type"),
        clean_code("status").alias("patient_status"),
        F.coalesce("modified_date", "_loaded_at").alias("valid_from"),
        F.col("modified_date").isNotNull().alias("_is_dated"), "_loaded_at")
    found = join_as_of(claims, patients, "patient_id", "service_from_date", "valid_from",
                       ["_is_dated", "_loaded_at"],
                       ["patient_payer_type", "patient_status", "valid_from"])
    return found.withColumn("payer_differs", F.coalesce(
        F.col("claim_payer_type") != F.col("patient_payer_type"), F.lit(False)))


PERSON_FIELDS = ("first_name", "last_name", "date_of_birth", "ssn_last_four", "medicare_id",
                 "phone_primary")


def duplicate_patients(registry: DataFrame, other: DataFrame) -> DataFrame:
    """People in both registries, despite typing errors and missing values."""
    found = match_records(latest_per_key(registry, "patient_id"), other, "patient_id", PERSON_FIELDS)
    return found.select(F.col("left_id").alias("patient_id"), F.col("right_id").alias("duplicate_id"),
                        F.col("probability").alias("match_probability"))


def overlapping_staff_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of completed visits that put one clinician in two places at once."""
    visits = (_latest(spark, raw_dir, "raw_visits")
              .where("staff_id is not null and visit_end_time > visit_start_time")
              .where(clean_code("visit_status") == "COMPLETED")
              .select("visit_id", "staff_id", "patient_id", "visit_start_time", "visit_end_time"))
    return overlapping_pairs(visits, "staff_id", "visit_id", "visit_start_time",
                             "visit_end_time").select(
        F.col("a.visit_id").alias("visit_a"), F.col("b.visit_id").alias("visit_b"), "a.staff_id",
        F.col("a.patient_id").alias("patient_a"), F.col("b.patient_id").alias("patient_b"),
        F.greatest("a.visit_start_time", "b.visit_start_time").alias("overlap_start"),
        F.least("a.visit_end_time", "b.visit_end_time").alias("overlap_end"))


def collections_by_payer_and_site(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Allowed, paid and unpaid amounts per payer and site, with every subtotal in one pass."""
    claims = _latest(spark, raw_dir, "raw_billing_claims").select(
        clean_code("payer_type").alias("payer_type"), "facility_id",
        clamp_rounded("allowed_amount", 2).alias("allowed"),
        clamp_rounded("paid_amount", 2).alias("paid"))

    def total(amount: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")

    level = F.element_at(F.array(*map(F.lit, ("PAYER_SITE", "PAYER", "SITE", "TOTAL"))),
                         F.grouping_id().cast("int") + 1)
    return (claims.cube("payer_type", "facility_id")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("claims"),
                 total("allowed").alias("allowed_total"), total("paid").alias("paid_total"))
            .select("level", "payer_type", "facility_id", "claims", "allowed_total", "paid_total",
                    (F.col("allowed_total") - F.col("paid_total")).cast("decimal(18,2)")
                    .alias("unpaid_total")))


def concurrent_medications_by_patient(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many different medicines each patient was on at once at most, and since when.

    Starts and ends are summed per medicine and day first, so that orders of one medicine
    that overlap or follow each other count once; then per patient and day.
    """
    orders = (_latest(spark, raw_dir, "raw_medications")
              .select("patient_id", clean_code("medication_name").alias("medicine"),
                      F.col("start_date").alias("day"), "end_date")
              .where("patient_id is not null and medicine <> '' and day is not null")
              .where("end_date is null or end_date >= day"))
    # The day after the end; an order without one never stops.
    steps = F.array(F.struct("day", F.lit(1).alias("step")),
                    F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step")))
    days = (orders.select("patient_id", "medicine", F.inline(steps)).where("day is not null")
            .groupBy("patient_id", "medicine", "day").agg(F.sum("step").alias("step")))
    so_far = Window.partitionBy("patient_id", "medicine").orderBy("day")
    on = (F.sum("step").over(so_far) > 0).cast("int")
    was_on = (F.sum("step").over(so_far) - F.col("step") > 0).cast("int")
    changes = (days.withColumn("change", on - was_on)
               .groupBy("patient_id", "day").agg(F.sum("change").alias("change")))
    at_once = F.sum("change").over(Window.partitionBy("patient_id").orderBy("day"))
    peaks = (changes.withColumn("medicines", at_once).groupBy("patient_id")
             .agg(F.max(F.struct("medicines", (-F.unix_date("day")).alias("since"))).alias("peak")))
    different = orders.groupBy("patient_id").agg(F.count_distinct("medicine").alias("medicines"))
    return different.join(peaks, "patient_id").select(
        "patient_id", "medicines", F.col("peak.medicines").alias("peak_medicines"),
        F.date_from_unix_date(-F.col("peak.since")).alias("peak_date"))
