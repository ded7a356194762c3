"""Jobs: one function per warehouse task, each taking ``(spark, raw_dir)``.

``raw_dir`` is the landing folder holding one ``<table>.parquet`` per raw
table. Jobs that store tables write them under a fresh folder of the
session's shared work root (``spark.checkpoint.dir``) and return what they
stored, read back. Clock-dependent values use ``as_of`` and ``run_ts``
(pinned defaults, see ``settings``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.versions import latest_per_key
from tidewell.plans import checks as ck
from tidewell.plans import intermediate as im
from tidewell.plans import reports as rp
from tidewell.plans.auto import auto_pipeline
from tidewell.plans.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from tidewell.plans.staging import stage, staged, stg_medications
from tidewell.plans.warehouse import INTERMEDIATE, RAW_TABLES, Warehouse, read_raws
from tidewell.sources.readers import read_raw, table_path
from tidewell.sources.tables import TableStore

VALID_AT = "2024-07-01 00:00:00"


def _wh(spark, label, as_of, run_ts) -> Warehouse:
    return Warehouse.fresh(spark, label, as_of=as_of, run_ts=run_ts)


def _intermediate(spark, raw_dir, name, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS):
    wh = _wh(spark, name, as_of, run_ts)
    model = INTERMEDIATE[name]
    st = Warehouse.staged(read_raws(spark, raw_dir, model.reads))
    return wh.write_intermediate(model, st).drop("modified_date")


# -- dimensions ------------------------------------------------------------

def build_dim_patients(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF,
                       run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Current-patient dimension, after writing the full patient history."""
    wh = _wh(spark, "dim_patients", as_of, run_ts)
    return wh.build_dim("dim_patients", read_raws(spark, raw_dir, ["raw_patients"]))


def build_dim_facilities(spark: SparkSession, raw_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Facility dimension: latest version of each site."""
    wh = _wh(spark, "dim_facilities", DEFAULT_AS_OF, run_ts)
    return wh.build_dim("dim_facilities", read_raws(spark, raw_dir, ["raw_facilities"]))


def build_dim_staff(spark: SparkSession, raw_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Staff dimension: latest version of each clinician."""
    wh = _wh(spark, "dim_staff", DEFAULT_AS_OF, run_ts)
    return wh.build_dim("dim_staff", read_raws(spark, raw_dir, ["raw_staff"]))


# -- facts -----------------------------------------------------------------

def load_fact(spark: SparkSession, raw_dir: str, fact: str, as_of=DEFAULT_AS_OF,
              run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """First incremental load of ``fact`` into a new warehouse folder."""
    from tidewell.plans.warehouse import FACT_INPUTS

    wh = _wh(spark, fact, as_of, run_ts)
    return wh.load_fact(fact, read_raws(spark, raw_dir, FACT_INPUTS[fact].reads))


def load_fact_admissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Admissions fact: latest version per admission."""
    return load_fact(spark, raw_dir, "fact_admissions")


def load_fact_discharges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Discharges fact: latest version per discharge."""
    return load_fact(spark, raw_dir, "fact_discharges")


def load_fact_referrals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Referrals fact with milestone gaps and conversion and pending flags."""
    return load_fact(spark, raw_dir, "fact_referrals")


def load_fact_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Episodes fact with length of stay and active flag."""
    return load_fact(spark, raw_dir, "fact_episodes")


def load_fact_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Visits fact with minutes, cleaned mileage and staff discipline fallback."""
    return load_fact(spark, raw_dir, "fact_visits")


def load_fact_billing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Billing fact with clamped amounts, payment delay and denial flag."""
    return load_fact(spark, raw_dir, "fact_billing")


def load_fact_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily census fact, one row per patient-day record."""
    return load_fact(spark, raw_dir, "fact_census")


def load_fact_budget(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly facility budget fact with clamped targets."""
    return load_fact(spark, raw_dir, "fact_budget")


# -- intermediate tables ---------------------------------------------------

def patient_history(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every version of every patient with validity intervals."""
    return _intermediate(spark, raw_dir, "int_patients_deduplicated", as_of)


def referral_admission_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each referral's progress toward admission and days per step."""
    return _intermediate(spark, raw_dir, "int_referral_to_admission_funnel")


def episodes_enriched(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each episode with its admission, discharge, stay length and lifecycle."""
    return _intermediate(spark, raw_dir, "int_episodes_deduplicated", as_of)


def visits_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each visit with staff name and role, durations and anomaly flags."""
    return _intermediate(spark, raw_dir, "int_visits_deduplicated")


def billing_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each claim joined to its episode rows, with cleaned amounts and rates."""
    return _intermediate(spark, raw_dir, "int_billing_deduplicated")


def census_facility_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each census row with its facility-day totals and level-of-care mix."""
    return _intermediate(spark, raw_dir, "int_census_deduplicated")


def budget_targets_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest budget per facility-month with clamped targets and margins."""
    return _intermediate(spark, raw_dir, "int_budget_deduplicated")


def budget_metrics_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Budget targets in long form with revenue per patient day."""
    return _intermediate(spark, raw_dir, "int_budget_unpivoted")


def stage_medications(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged medication orders, published as the view ``stg_medications``."""
    df = stg_medications(read_raw(spark, raw_dir, "raw_medications"))
    df.createOrReplaceTempView("stg_medications")
    return df


# -- checks ----------------------------------------------------------------

def staging_key_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Not-null and unique failures on the key of every staged table."""
    st = {t: staged(spark, raw_dir, t) for t in ck.STAGED_KEY_TABLES}
    return ck.staging_key_checks(st)


def _full_build(spark, raw_dir, label, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS):
    wh = _wh(spark, label, as_of, run_ts)
    wh.full_build(read_raws(spark, raw_dir))
    return wh


def mart_key_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared rule failures on every dimension and fact after a full build."""
    wh = _full_build(spark, raw_dir, "mart_key_checks")
    tables = {m: wh.table("mart", m) for m in ck.MART_RULES}
    return ck.declared_counts(tables, ck.MART_RULES)


def intermediate_declared_checks(spark: SparkSession, raw_dir: str,
                                 further: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Declared not-null, unique and accepted-value failures on the intermediate tables.

    Every rule has a row, with zero failures if it passes. ``further`` holds seed
    tables to check as well, by model name.
    """
    wh = _wh(spark, "intermediate_checks", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    st = Warehouse.staged(read_raws(spark, raw_dir))
    ints = wh.write_intermediates(st)
    return ck.declared_counts({**ints, **(further or {})},
                              ck.INTERMEDIATE_RULES | ck.OPTIONAL_RULES).unionByName(
        ck.accepted_value_counts(ints))


def accepted_values_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside the accepted lists for lifecycle, funnel stage and conversion."""
    wh = _wh(spark, "accepted_values", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    raws = read_raws(spark, raw_dir, ["raw_episodes", "raw_admissions", "raw_discharges",
                                      "raw_referrals"])
    st = Warehouse.staged(raws)
    episodes = wh.write_intermediate(INTERMEDIATE["int_episodes_deduplicated"], st)
    funnel = wh.write_intermediate(INTERMEDIATE["int_referral_to_admission_funnel"], st)
    fact = wh.load_fact("fact_referrals", raws)
    return ck.accepted_value_failures(episodes, funnel, fact)


def relationship_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Census and admission fact rows whose patient is missing from the dimension."""
    wh = _wh(spark, "relationships", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    raws = read_raws(spark, raw_dir, ["raw_census", "raw_admissions", "raw_patients"])
    facts = {f: wh.load_fact(f, raws) for f in ck.PATIENT_REFERENCES}
    return ck.relationship_failures(facts, wh.build_dim("dim_patients", raws))


def check_current_patients_in_dim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current patients of the history that the dimension lacks."""
    wh = _wh(spark, "current_patients_in_dim", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    dim = wh.build_dim("dim_patients", read_raws(spark, raw_dir, ["raw_patients"]))
    return ck.check_current_patients_in_dim(wh.table("intermediate",
                                                     "int_patients_deduplicated"), dim)


def check_budget_unpivot_complete(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Budgets whose long form lacks some of its ten metric rows."""
    targets = budget_targets_clean(spark, raw_dir)
    long = budget_metrics_long(spark, raw_dir)
    return ck.check_budget_unpivot_complete(targets, long)


def check_census_counts_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Census rows whose level-of-care counts miss the facility-day total."""
    return ck.check_census_counts_sum(census_facility_mix(spark, raw_dir))


def check_funnel_matches_referrals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel rows whose referral is missing from the referrals fact."""
    wh = _wh(spark, "funnel_matches_referrals", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    raws = read_raws(spark, raw_dir, ["raw_referrals", "raw_admissions"])
    funnel = wh.write_intermediate(INTERMEDIATE["int_referral_to_admission_funnel"],
                                   Warehouse.staged(raws))
    return ck.check_funnel_matches_referrals(funnel, wh.load_fact("fact_referrals", raws))


def check_no_episodes_lost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enriched episodes that never reached the episodes fact."""
    wh = _wh(spark, "no_episodes_lost", DEFAULT_AS_OF, DEFAULT_RUN_TS)
    raws = read_raws(spark, raw_dir, ["raw_episodes", "raw_admissions", "raw_discharges"])
    episodes = wh.write_intermediate(INTERMEDIATE["int_episodes_deduplicated"],
                                     Warehouse.staged(raws))
    return ck.check_no_episodes_lost(episodes, wh.merge_fact("fact_episodes", episodes))


def check_no_negative_billing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Enriched claims with a negative billed or paid amount."""
    return ck.check_no_negative_billing(billing_enriched(spark, raw_dir))


# -- whole warehouse -------------------------------------------------------

def warehouse_full_build(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF,
                         run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build every layer in dependency order; one summary row per table written."""
    wh = _wh(spark, "warehouse", as_of, run_ts)
    return wh.full_build(read_raws(spark, raw_dir))


def continue_warehouse(spark: SparkSession, raw_dir: str, folder: str, full_refresh: bool = False,
                       as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build the warehouse in ``folder``, or continue the one there; report changes per mart.

    Facts merge what landed since the last run, dimensions are replaced. ``full_refresh``
    loads every fact anew.
    """
    wh = Warehouse(TableStore(spark, folder), as_of=as_of, run_ts=run_ts)
    return wh.next_load(read_raws(spark, raw_dir), full_refresh)


def warehouse_check_suite(spark: SparkSession, raw_dir: str,
                          further: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every declared and hand-written check over all layers after a full build.

    Every rule has a row, with zero failures if it passes. ``further`` holds
    tables outside the build, such as seeds, by model name.
    """
    wh = _full_build(spark, raw_dir, "check_suite")
    raws = read_raws(spark, raw_dir)
    st = Warehouse.staged(raws)
    ints = {name: wh.table("intermediate", name) for name in INTERMEDIATE}
    mart_tables = {m: wh.table("mart", m) for m in ck.MART_RULES}
    relationships = ck.relationship_failures(mart_tables, mart_tables["dim_patients"]).select(
        "model", "column_name", F.lit("relationships").alias("check_name"), "failures")
    hand_written = [
        ck.row_count_rule(ck.check_current_patients_in_dim(
            ints["int_patients_deduplicated"], mart_tables["dim_patients"]),
            "int_patients_deduplicated", "patient_id", "current_patients_in_dim"),
        ck.row_count_rule(ck.check_budget_unpivot_complete(
            ints["int_budget_deduplicated"], ints["int_budget_unpivoted"]),
            "int_budget_unpivoted", "budget_id", "budget_unpivot_complete"),
        ck.row_count_rule(ck.check_census_counts_sum(ints["int_census_deduplicated"]),
                          "int_census_deduplicated", "facility_daily_census",
                          "census_counts_sum"),
        ck.row_count_rule(ck.check_funnel_matches_referrals(
            ints["int_referral_to_admission_funnel"], ints["int_referrals_deduplicated"]),
            "int_referral_to_admission_funnel", "referral_id", "funnel_matches_referrals"),
        ck.row_count_rule(ck.check_no_episodes_lost(
            ints["int_episodes_deduplicated"], mart_tables["fact_episodes"]),
            "fact_episodes", "episode_id", "no_episodes_lost"),
        ck.row_count_rule(ck.check_no_negative_billing(ints["int_billing_deduplicated"]),
                          "int_billing_deduplicated", "billed_amount", "no_negative_billing"),
    ]
    parts = [ck.staging_key_checks(st), ck.declared_counts(ints, ck.INTERMEDIATE_RULES),
             ck.accepted_value_counts({**ints, **mart_tables}),
             ck.declared_counts(mart_tables, ck.MART_RULES), relationships, *hand_written]
    if further:
        parts.append(ck.declared_counts(further, ck.OPTIONAL_RULES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reports ---------------------------------------------------------------

def orphan_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reference column: latest rows checked, NULL references and orphans."""
    tables = sorted({t for fk in rp.FOREIGN_KEYS for t in (fk[0], fk[2])})
    return rp.orphan_foreign_keys(read_raws(spark, raw_dir, tables))


def facility_monthly_adc_vs_budget(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Actual against budgeted average daily census per facility-month."""
    targets = im.budget_targets(staged(spark, raw_dir, "raw_budget"))
    census = latest_per_key(read_raw(spark, raw_dir, "raw_census")
                            .select("census_id", "census_date", "facility_id",
                                    "modified_date", "_loaded_at", "_row_hash"), "census_id")
    return rp.facility_monthly_adc_vs_budget(targets, census)


def referral_conversion_by_source_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly referral funnel by source type."""
    funnel = im.referral_funnel(staged(spark, raw_dir, "raw_referrals"),
                                staged(spark, raw_dir, "raw_admissions"))
    return rp.referral_conversion_by_source_month(funnel)


def visit_hours_by_staff_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly visit load per clinician."""
    visits = im.visits_enriched(staged(spark, raw_dir, "raw_visits"),
                                staged(spark, raw_dir, "raw_staff"))
    return rp.visit_hours_by_staff_month(visits)


def billing_collections_by_payer_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly billing by payer type."""
    claims = latest_per_key(staged(spark, raw_dir, "raw_billing_claims"), "claim_id")
    return rp.billing_collections_by_payer_month(claims)


def patients_valid_at(spark: SparkSession, raw_dir: str, at=VALID_AT,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient versions valid at the instant ``at``."""
    history = im.patient_history(staged(spark, raw_dir, "raw_patients"), as_of)
    return rp.patients_valid_at(history, at)


def census_distinct_patients_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct patients per facility and month."""
    census = latest_per_key(read_raw(spark, raw_dir, "raw_census")
                            .select("census_id", "census_date", "facility_id", "patient_id",
                                    "modified_date", "_loaded_at", "_row_hash"), "census_id")
    return rp.census_distinct_patients_approx(census)


def length_of_stay_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile stay of closed episodes per facility."""
    episodes = latest_per_key(read_raw(spark, raw_dir, "raw_episodes"), "episode_id")
    return rp.length_of_stay_quantiles_approx(episodes)


# -- schema-driven builds --------------------------------------------------

def auto_build(spark: SparkSession, raw_dir: str, tables, label: str,
               run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Schema-driven three-layer build of ``tables``; one summary row per layer.

    Tables are read with the schemas stored in their files. The key checks of
    every layer are written next to the marts as ``auto_key_checks``.
    """
    store = TableStore.fresh(spark, label)
    frames = {t: spark.read.parquet(table_path(raw_dir, t)) for t in tables}
    result = auto_pipeline(frames, store, run_ts)
    store.write(result.checks, "checks", "auto_key_checks")
    return result.summary


def auto_build_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schema-driven build of the twelve raw landing tables."""
    return auto_build(spark, raw_dir, RAW_TABLES, "auto_raw")


def auto_build_tpch_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schema-driven build of customer, orders and lineitem."""
    return auto_build(spark, raw_dir, ("customer", "orders", "lineitem"), "auto_tpch")

