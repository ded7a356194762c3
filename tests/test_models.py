"""Model rules on small hand-built rows, odd cases included."""

import datetime as dt
from decimal import Decimal

from tidewell.plans import intermediate as im
from tidewell.plans.staging import stage
from tidewell.sources.schemas import RAW_SCHEMAS, raw_columns

T = dt.datetime
D = dt.date


def raw(spark, table, rows):
    """Rows given as dicts; missing columns are NULL, the landing tail gets defaults."""
    cols = raw_columns(table)
    full = []
    for i, r in enumerate(rows):
        r = {"_loaded_at": T(2024, 1, 1), "_source_file": "f.csv", "_row_hash": f"h{i}", **r}
        full.append(tuple(r.get(c) for c in cols))
    return stage(spark.createDataFrame(full, RAW_SCHEMAS[table]), table)


def test_census_mix_and_sum_check(spark):
    from tidewell.plans.checks import check_census_counts_sum

    rows = [{"census_id": f"C{i}", "census_date": D(2024, 1, 1), "facility_id": "F1",
             "level_of_care": loc} for i, loc in enumerate([" routine", "ROUTINE", "OTHER"])]
    rows.append({"census_id": "C9", "census_date": D(2024, 1, 1), "facility_id": None,
                 "level_of_care": "GIP"})
    mix = im.census_facility_mix(im.census_latest(raw(spark, "raw_census", rows)))
    got = {r.census_id: r for r in mix.collect()}
    assert got["C0"].facility_daily_census == 3 and got["C0"].facility_routine_count == 2
    assert got["C0"].facility_routine_pct == Decimal("0.67")
    assert got["C9"].facility_daily_census is None and got["C9"].facility_gip_pct is None
    assert check_census_counts_sum(mix).count() == 3


def test_billing_repeats_claims_per_episode_version(spark):
    claims = raw(spark, "raw_billing_claims", [
        {"claim_id": "CL1", "episode_id": "E1", "billed_amount": Decimal("100"),
         "paid_amount": Decimal("-20"), "adjustment_amount": Decimal("-10")}])
    episodes = raw(spark, "raw_episodes", [
        {"episode_id": "E1", "level_of_care": "routine", "modified_date": T(2024, 1, 1)},
        {"episode_id": "E1", "level_of_care": "gip", "modified_date": T(2024, 2, 1)}])
    all_versions = im.billing_enriched(claims, episodes).collect()
    assert len(all_versions) == 2
    r = all_versions[0]
    assert (r.paid_amount, r.adjustment_amount) == (Decimal("0.00"), Decimal("10.00"))
    assert (r.payment_rate, r.adjustment_rate) == (Decimal("-0.20"), Decimal("-0.10"))
    one = im.billing_enriched(claims, episodes, latest_episode=True).collect()
    assert [x.level_of_care for x in one] == ["GIP"]


def test_budget_margin_uses_raw_values(spark):
    b = raw(spark, "raw_budget", [
        {"budget_id": "B1", "budget_date": D(2024, 2, 1), "revenue_budget": Decimal("58000"),
         "expense_budget": Decimal("-50"), "adc_budget": Decimal("10"),
         "admissions_budget": Decimal("1"), "discharges_budget": Decimal("1"),
         "referrals_budget": Decimal("1"), "fte_budget": None}])
    t = im.budget_targets(b).first()
    assert t.expense_budget == Decimal("0.00") and t.net_margin_budget == Decimal("58050.00")
    assert t.margin_pct == Decimal("1.00")
    long = {r.metric_name: r.metric_value for r in im.budget_metrics_long(b).collect()}
    assert len(long) == 9 and "FTE_BUDGET" not in long
    assert long["REVENUE_PER_PATIENT_DAY"] == 200.0


def test_funnel_follows_admissions_back_to_referrals(spark):
    refs = raw(spark, "raw_referrals", [
        {"referral_id": "R1", "referral_date": D(2024, 1, 1), "referral_status": "pending "},
        {"referral_id": "R2", "referral_date": D(2024, 1, 2), "referral_outcome": "DECLINED"},
        {"referral_id": "R3", "referral_date": D(2024, 1, 3), "converted_to_admission_id": "A9"},
    ])
    adm = raw(spark, "raw_admissions", [
        {"admission_id": "A1", "referral_id": "R1", "admission_date": D(2024, 1, 5),
         "modified_date": T(2024, 1, 5)},
        {"admission_id": "A1", "referral_id": "R2", "admission_date": D(2024, 1, 6),
         "modified_date": T(2024, 1, 6)},
        {"admission_id": "A2", "referral_id": None}])
    f = {r.referral_id: r for r in im.referral_funnel(refs, adm).collect()}
    assert f["R1"].funnel_stage == "CONVERTED" and f["R2"].funnel_stage == "CONVERTED"
    assert f["R1"].days_referral_to_admission == 4
    assert f["R3"].is_converted is False and f["R3"].funnel_stage is None
    plain = {r.referral_id: r for r in im.referrals_latest(refs).collect()}
    assert plain["R3"].is_converted is True and plain["R1"].is_pending is True


def test_episode_lifecycle_order(spark):
    eps = raw(spark, "raw_episodes", [
        {"episode_id": "E1", "episode_start_date": D(2025, 1, 1), "status": "active",
         "revocation_date": D(2025, 1, 3)},
        {"episode_id": "E2", "episode_start_date": D(2025, 1, 1), "status": "ACTIVE"}])
    dis = raw(spark, "raw_discharges", [
        {"discharge_id": "D1", "episode_id": "E1", "discharge_date": D(2025, 1, 20)}])
    adm = raw(spark, "raw_admissions", [{"admission_id": "A1", "episode_id": "E2"}])
    e = {r.episode_id: r for r in im.episodes_enriched(eps, adm, dis, D(2025, 1, 31)).collect()}
    assert e["E1"].episode_lifecycle_status == "DISCHARGED" and e["E1"].is_active
    assert e["E2"].episode_lifecycle_status == "ACTIVE" and e["E2"].length_of_stay == 30
    assert e["E2"].has_admission and not e["E2"].has_discharge


def test_visit_durations_and_staff_fallback(spark):
    visits = raw(spark, "raw_visits", [
        {"visit_id": "V1", "staff_id": "S1", "visit_start_time": T(2024, 1, 1, 9, 0, 59),
         "visit_end_time": T(2024, 1, 1, 9, 1, 1), "mileage": Decimal("-1")},
        {"visit_id": "V2", "staff_id": "S1", "visit_start_time": T(2024, 1, 1, 9),
         "visit_end_time": T(2024, 1, 1, 9), "discipline": "rn"},
        {"visit_id": "V3", "staff_id": "S9", "visit_start_time": T(2024, 1, 1, 10),
         "visit_end_time": T(2024, 1, 1, 9), "mileage": Decimal("500")}])
    staff = raw(spark, "raw_staff", [
        {"staff_id": "S1", "first_name": "ana", "last_name": None, "discipline": "sw"}])
    v = {r.visit_id: r for r in im.visits_enriched(visits, staff).collect()}
    assert (v["V1"].visit_duration_minutes, v["V1"].visit_duration_hours) == (1, Decimal("0.02"))
    assert v["V1"].discipline == "SW" and v["V1"].staff_name is None
    assert v["V1"].mileage is None and v["V1"].has_mileage_anomaly
    assert v["V2"].visit_duration_minutes is None and not v["V2"].has_time_anomaly
    assert v["V2"].discipline == "RN"
    assert v["V3"].has_time_anomaly and v["V3"].mileage == Decimal("500.0")
    assert not v["V3"].has_mileage_anomaly


def test_staging_trims_blanks_not_tabs(spark):
    df = raw(spark, "raw_medications", [
        {"medication_id": "M1", "route": " oral\t", "medication_name": "  Morphine "}])
    r = df.first()
    assert r.route == "ORAL\t" and r.medication_name == "Morphine"
    assert stage(df, "raw_medications").collect() == df.collect()
