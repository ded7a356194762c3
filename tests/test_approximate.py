"""Approximate reports against exact brute-force answers over the test tables."""

import math
import os

import pandas as pd

from tidewell.plans import jobs


def _latest(df, key):
    df = df.sort_values(["modified_date", "_loaded_at", "_row_hash"],
                        ascending=[False, False, False], na_position="last")
    return df.drop_duplicates(key, keep="first")


def test_distinct_patients_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.census_distinct_patients_approx(spark, folder).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "raw_census.parquet"))
    c = _latest(raw, "census_id")
    c = c[c.census_date.notna() & c.facility_id.notna()].copy()
    c["census_month"] = pd.to_datetime(c.census_date).dt.to_period("M").dt.start_time.dt.date
    exact = c.groupby(["facility_id", "census_month"]).agg(
        patient_days=("census_id", "size"), distinct=("patient_id", "nunique")).reset_index()
    merged = exact.merge(got, on=["facility_id", "census_month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.patient_days_x == merged.patient_days_y).all()
    assert ((merged.distinct_patients - merged.distinct).abs() <= 0.05 * merged.distinct).all()


def test_stay_quantiles_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.length_of_stay_quantiles_approx(spark, folder).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "raw_episodes.parquet"))
    e = _latest(raw, "episode_id")
    e = e[e.episode_start_date.notna() & e.episode_end_date.notna()].copy()
    e["los"] = (pd.to_datetime(e.episode_end_date) - pd.to_datetime(e.episode_start_date)).dt.days
    for fac, grp in e.groupby("facility_id", dropna=False):
        vals = sorted(grp.los)
        row = got[got.facility_id.isna()] if pd.isna(fac) else got[got.facility_id == fac]
        assert int(row.episodes.iloc[0]) == len(vals)
        for q, col in ((0.5, "los_p50"), (0.9, "los_p90")):
            exact = vals[max(math.ceil(q * len(vals)), 1) - 1]
            assert abs(row[col].iloc[0] - exact) <= 0.05 * abs(exact)


def test_declared_checks_report_every_rule(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = jobs.intermediate_declared_checks(spark, folder).collect()
    rules = {(r.model, r.column_name, r.check_name) for r in out}
    assert len(rules) == len(out)
    assert ("int_episodes_deduplicated", "episode_id", "unique") in rules
    assert ("int_referral_to_admission_funnel", "funnel_stage", "accepted_values") in rules
    got = {(r.model, r.column_name, r.check_name): r.failures for r in out}
    assert got[("int_census_deduplicated", "census_id", "unique")] == 0
