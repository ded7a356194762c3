"""CSV seeds: small hand-kept files with their own messy headers.

A seed is loaded as text, staged into the same columns and text rules as its
raw twin (headers renamed, digit strings kept as text, dates and numbers
cast), stamped with the run time and the seed's name, and fingerprinted. The
seed layer then keeps the newest row per key and adds a change fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.dates import age_calendar_years, boundary_minutes, open_duration
from tidewell.functions.keys import hash_key
from tidewell.functions.text import full_name, true_or_false
from tidewell.operators.versions import latest_per_key, version_order
from tidewell.plans.checks import OPTIONAL_RULES, declared_counts
from tidewell.plans.settings import ts_literal
from tidewell.plans.staging import stage
from tidewell.sources.readers import load_csv_seed
from tidewell.sources.schemas import RAW_KEYS, RAW_SCHEMAS
from tidewell.sources.tables import TableStore, side_by_side


@dataclass(frozen=True)
class Seed:
    """A seed file: its raw twin, header-to-column map and fingerprint columns."""

    name: str
    twin: str
    headers: tuple[tuple[str, str], ...]
    source_hash: tuple[str, ...]
    hash_key: tuple[str, ...]

    @property
    def header_names(self) -> list[str]:
        return [h for h, _ in self.headers]

    @property
    def key(self) -> str:
        return RAW_KEYS[self.twin]


# Seed headers in file order, each with the staged column it becomes.
SEEDS: dict[str, Seed] = {s.name: s for s in [
    Seed("raw_patients_seed", "raw_patients", (
        ("PatID", "patient_id"), ("fName", "first_name"), ("lName", "last_name"),
        ("DOB", "date_of_birth"), ("Gndr", "gender"), ("ssn4", "ssn_last_four"),
        ("PrimaryDxCode", "primary_diagnosis_code"), ("PrimaryDxDesc", "primary_diagnosis_desc"),
        ("payerTyp", "payer_type"), ("Payer_Name", "payer_name"),
        ("Medicare_Nbr", "medicare_id"), ("Medicaid_Nbr", "medicaid_id"),
        ("Ins_ID", "insurance_id"), ("addr1", "address_line_1"), ("addr2", "address_line_2"),
        ("PatCity", "city"), ("St", "state"), ("ZipCd", "zip_code"), ("Cnty", "county"),
        ("PrimaryPh", "phone_primary"), ("SecondaryPh", "phone_secondary"),
        ("EmrgContactNm", "emergency_contact_name"),
        ("EmrgContactPh", "emergency_contact_phone"),
        ("AttPhysNPI", "attending_physician_npi"), ("AttPhysName", "attending_physician_name"),
        ("Pat_Status", "status"), ("create_dt", "created_date"), ("modify_dt", "modified_date"),
    ), ("patient_id", "first_name", "last_name", "date_of_birth", "gender",
        "primary_diagnosis_code", "payer_type", "status"),
       ("patient_id", "first_name", "last_name", "date_of_birth", "gender",
        "primary_diagnosis_code", "payer_type", "city", "state", "attending_physician_npi",
        "status")),
    Seed("raw_facilities_seed", "raw_facilities", (
        ("facID", "facility_id"), ("FacilityName", "facility_name"),
        ("FacTyp", "facility_type"), ("fac_npi", "npi"), ("fac_ccn", "ccn"),
        ("LicenseNo", "license_number"), ("Addr1", "address_line_1"), ("FacCity", "city"),
        ("FacState", "state"), ("FacZip", "zip_code"), ("FacCounty", "county"),
        ("FacPhone", "phone"), ("FacFax", "fax"), ("TotalBeds", "total_bed_capacity"),
        ("IPU_Beds", "ipu_bed_capacity"), ("FacRegion", "region"), ("fac_status", "status"),
        ("createDt", "created_date"), ("modifyDt", "modified_date"),
    ), ("facility_id", "facility_name", "facility_type", "npi", "city", "state", "status"),
       ("facility_id", "facility_name", "facility_type", "npi", "city", "state", "region",
        "status")),
    Seed("raw_staff_seed", "raw_staff", (
        ("staffID", "staff_id"), ("fName", "first_name"), ("lName", "last_name"),
        ("Disc", "discipline"), ("StaffRole", "role"), ("staff_npi", "npi"),
        ("LicNo", "license_number"), ("facId", "facility_id"), ("TeamID", "team_id"),
        ("HireDt", "hire_date"), ("TermDt", "termination_date"), ("Email", "email"),
        ("StaffPhone", "phone"), ("staff_status", "status"), ("createDt", "created_date"),
        ("modifyDt", "modified_date"),
    ), ("staff_id", "first_name", "last_name", "discipline", "role", "facility_id", "status"),
       ("staff_id", "first_name", "last_name", "discipline", "role", "npi", "facility_id",
        "status")),
    Seed("raw_admissions_seed", "raw_admissions", (
        ("admId", "admission_id"), ("pat_id", "patient_id"), ("episodeID", "episode_id"),
        ("facId", "facility_id"), ("admDate", "admission_date"), ("AdmType", "admission_type"),
        ("Adm_Source", "admission_source"), ("refId", "referral_id"), ("LOC", "level_of_care"),
        ("SvcType", "service_type"), ("PrimDxCd", "primary_diagnosis_code"),
        ("AttendPhysNPI", "attending_physician_npi"), ("nurseID", "nurse_id"),
        ("aideID", "aide_id"), ("swID", "social_worker_id"), ("chapID", "chaplain_id"),
        ("record_status", "status"), ("createDt", "created_date"),
        ("modifyDt", "modified_date"),
    ), ("admission_id", "patient_id", "episode_id", "facility_id", "admission_date",
        "admission_type", "status"),
       ("admission_id", "patient_id", "episode_id", "facility_id", "admission_date",
        "admission_type", "admission_source", "level_of_care", "status")),
    Seed("raw_episodes_seed", "raw_episodes", (
        ("epId", "episode_id"), ("pat_id", "patient_id"), ("facId", "facility_id"),
        ("EpStartDt", "episode_start_date"), ("EpEndDt", "episode_end_date"),
        ("EpisodeTyp", "episode_type"), ("BenefitPd", "benefit_period"),
        ("CertStartDt", "certification_start_date"), ("CertEndDt", "certification_end_date"),
        ("RecertDt", "recertification_date"), ("LOC", "level_of_care"),
        ("PrimDxCd", "primary_diagnosis_code"), ("PrimDxDesc", "primary_diagnosis_desc"),
        ("AttendPhysNPI", "attending_physician_npi"), ("payerTyp", "payer_type"),
        ("Payer_Name", "payer_name"), ("ElectionDt", "election_date"),
        ("RevocationDt", "revocation_date"), ("ep_status", "status"),
        ("createDt", "created_date"), ("modifyDt", "modified_date"),
    ), ("episode_id", "patient_id", "facility_id", "episode_start_date", "episode_type",
        "level_of_care", "status"),
       ("episode_id", "patient_id", "facility_id", "episode_start_date", "episode_end_date",
        "episode_type", "level_of_care", "payer_type", "status")),
    Seed("raw_visits_seed", "raw_visits", (
        ("visitID", "visit_id"), ("pat_id", "patient_id"), ("episodeID", "episode_id"),
        ("staffID", "staff_id"), ("facId", "facility_id"), ("VisitDt", "visit_date"),
        ("VisitStartTm", "visit_start_time"), ("VisitEndTm", "visit_end_time"),
        ("Disc", "discipline"), ("VstType", "visit_type"), ("VstStatus", "visit_status"),
        ("Miles", "mileage"), ("createDt", "created_date"), ("modifyDt", "modified_date"),
    ), ("visit_id", "patient_id", "episode_id", "staff_id", "visit_date", "discipline",
        "visit_status"),
       ("visit_id", "patient_id", "episode_id", "staff_id", "visit_date", "discipline",
        "visit_type", "visit_status")),
]}


def _raw_types(twin: str) -> dict[str, str]:
    types = {}
    for part in RAW_SCHEMAS[twin].split(", "):
        name, dtype = part.strip().split(" ", 1)
        types[name] = dtype
    return types


def load_seed(spark: SparkSession, path: str, seed: str) -> DataFrame:
    """Read a seed CSV with its header row, every column as text."""
    return load_csv_seed(spark, path, SEEDS[seed].header_names)


def stage_seed(df: DataFrame, seed: str, run_ts) -> DataFrame:
    """Rename, type, clean, stamp and fingerprint a seed's rows.

    Text columns stay text, so identifiers keep leading zeros; the other
    columns take their raw twin's type. ``_loaded_at`` is the run stamp and
    ``_source_file`` the seed's name; ``_row_hash`` fingerprints the staged
    values of the seed's listed columns.
    """
    spec = SEEDS[seed]
    types = _raw_types(spec.twin)
    typed = df.select(*[
        (F.col(f"`{h}`") if types[c] == "STRING" else F.col(f"`{h}`").cast(types[c])).alias(c)
        for h, c in spec.headers])
    cleaned = stage(typed, spec.twin)
    return cleaned.select(*cleaned.columns, ts_literal(run_ts).alias("_loaded_at"),
                          F.lit(seed).alias("_source_file"),
                          hash_key(*spec.source_hash).alias("_row_hash"))


def _newest(staged: DataFrame, key: str) -> DataFrame:
    return latest_per_key(staged, key, version_order(tiebreak=(key, "_row_hash")))


def seed_intermediate(staged: DataFrame, seed: str, as_of) -> DataFrame:
    """Newest row per key of a staged seed, with its derived columns and fingerprints."""
    spec = SEEDS[seed]
    row = _newest(staged, spec.key)
    effective_from = F.coalesce(F.col("created_date"), F.col("_loaded_at")).alias("effective_from")
    tail = [F.col("_loaded_at"), F.col("_row_hash").alias("_source_hash"),
            hash_key(*spec.hash_key).alias("_hash_key")]
    if seed == "raw_patients_seed":
        cols = ["patient_id", "first_name", "last_name",
                full_name("first_name", "last_name").alias("full_name"), "date_of_birth",
                age_calendar_years("date_of_birth", as_of).alias("age"), "gender",
                "primary_diagnosis_code", "primary_diagnosis_desc", "payer_type", "payer_name",
                "medicare_id", "medicaid_id", "city", "state", "zip_code", "county",
                "attending_physician_npi", "attending_physician_name", "status",
                effective_from]
    elif seed == "raw_facilities_seed":
        cols = ["facility_id", "facility_name", "facility_type", "npi", "ccn", "city", "state",
                "zip_code", "county", "region", "total_bed_capacity", "ipu_bed_capacity",
                "status", effective_from]
    elif seed == "raw_staff_seed":
        cols = ["staff_id", "first_name", "last_name",
                full_name("first_name", "last_name").alias("full_name"), "discipline", "role",
                "npi", "facility_id", "hire_date", "termination_date", "status",
                effective_from]
    elif seed == "raw_admissions_seed":
        cols = ["admission_id", "patient_id", "episode_id", "facility_id", "referral_id",
                "admission_date", "admission_type", "admission_source", "level_of_care",
                "service_type", "primary_diagnosis_code", "status"]
    elif seed == "raw_episodes_seed":
        cols = ["episode_id", "patient_id", "facility_id", "episode_start_date",
                "episode_end_date", "episode_type", "benefit_period",
                "certification_start_date", "certification_end_date", "recertification_date",
                "level_of_care", "primary_diagnosis_code", "primary_diagnosis_desc",
                "payer_type", "payer_name", "election_date", "revocation_date",
                open_duration("episode_start_date", "episode_end_date", as_of)
                .alias("length_of_stay"),
                true_or_false(F.col("episode_end_date").isNull()
                              & (F.col("status") == "ACTIVE")).alias("is_active"),
                "status"]
    elif seed == "raw_visits_seed":
        cols = ["visit_id", "patient_id", "episode_id", "staff_id", "facility_id",
                "visit_date", "visit_start_time", "visit_end_time",
                boundary_minutes("visit_start_time", "visit_end_time")
                .alias("visit_duration_minutes"),
                "discipline", "visit_type", "visit_status", "mileage"]
    else:
        raise KeyError(seed)
    return row.select(*cols, *tail)


def seed_load(spark: SparkSession, path: str, seed: str, store: TableStore, run_ts,
              as_of) -> DataFrame:
    """Load, stage and deduplicate one seed; write its seed table and return it."""
    staged = stage_seed(load_seed(spark, path, seed), seed, run_ts)
    staged.createOrReplaceTempView("stg_seed_" + SEEDS[seed].twin[len("raw_"):])
    name = "int_seed_" + SEEDS[seed].twin[len("raw_"):] + "_deduplicated"
    return store.write(seed_intermediate(staged, seed, as_of), "seed_data", name)


def seed_key_checks(spark: SparkSession, folder: str, store: TableStore, run_ts,
                    as_of) -> DataFrame:
    """Load all six seeds from ``<folder>/<seed>`` and count failures of their declared rules."""
    def load(seed: str, table: str) -> dict[str, DataFrame]:
        built = seed_load(spark, f"{folder}/{seed}", seed, store, run_ts, as_of)
        return {f"stg_seed_{table}": spark.table(f"stg_seed_{table}"),
                f"int_seed_{table}_deduplicated": built}

    loaded = side_by_side({seed: partial(load, seed, spec.twin[len("raw_"):])
                           for seed, spec in SEEDS.items()})
    return declared_counts({name: df for tables in loaded.values() for name, df in tables.items()},
                           OPTIONAL_RULES)
