"""Each job agrees with its DuckDB statement over the shared test tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from tidewell.plans import jobs
from tidewell.plans import reference_sql as R

CASES = {
    "staging_key_checks": R.STAGING_KEY_CHECKS,
    "relationship_checks": R.RELATIONSHIP_CHECKS,
    "accepted_values_checks": R.ACCEPTED_VALUES_CHECKS,
    "check_current_patients_in_dim": R.CHECK_CURRENT_PATIENTS_IN_DIM,
    "check_budget_unpivot_complete": R.CHECK_BUDGET_UNPIVOT_COMPLETE,
    "check_census_counts_sum": R.CHECK_CENSUS_COUNTS_SUM,
    "check_funnel_matches_referrals": R.CHECK_FUNNEL_MATCHES_REFERRALS,
    "check_no_episodes_lost": R.CHECK_NO_EPISODES_LOST,
    "check_no_negative_billing": R.CHECK_NO_NEGATIVE_BILLING,
    "build_dim_patients": R.DIM_PATIENTS,
    "build_dim_facilities": R.DIM_FACILITIES,
    "build_dim_staff": R.DIM_STAFF,
    "load_fact_admissions": R.FACT_ADMISSIONS,
    "load_fact_discharges": R.FACT_DISCHARGES,
    "load_fact_referrals": R.FACT_REFERRALS,
    "load_fact_episodes": R.FACT_EPISODES,
    "load_fact_visits": R.FACT_VISITS,
    "load_fact_billing": R.FACT_BILLING,
    "load_fact_census": R.FACT_CENSUS,
    "load_fact_budget": R.FACT_BUDGET,
    "patient_history": R.PATIENT_HISTORY,
    "referral_admission_funnel": R.REFERRAL_FUNNEL,
    "episodes_enriched": R.EPISODES_ENRICHED,
    "visits_enriched": R.VISITS_ENRICHED,
    "billing_enriched": R.BILLING_ENRICHED,
    "census_facility_mix": R.CENSUS_FACILITY_MIX,
    "budget_targets_clean": R.BUDGET_TARGETS,
    "budget_metrics_long": R.BUDGET_METRICS_LONG,
    "stage_medications": R.STAGE_MEDICATIONS,
    "orphan_foreign_keys": R.ORPHAN_FOREIGN_KEYS,
    "facility_monthly_adc_vs_budget": R.FACILITY_MONTHLY_ADC_VS_BUDGET,
    "referral_conversion_by_source_month": R.REFERRAL_CONVERSION_BY_SOURCE_MONTH,
    "visit_hours_by_staff_month": R.VISIT_HOURS_BY_STAFF_MONTH,
    "billing_collections_by_payer_month": R.BILLING_COLLECTIONS_BY_PAYER_MONTH,
    "patients_valid_at": R.PATIENTS_VALID_AT,
    "auto_build_raw_tables": R.AUTO_BUILD_RAW_TABLES,
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    rel = con.execute(CASES[name])
    assert df.columns == [d[0] for d in rel.description]
    assert _rows(df.collect()) == _rows(rel.fetchall())
