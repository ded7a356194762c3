"""DuckDB statements that state what each deterministic job returns.

They run over the raw tables registered as views under their own names and
serve as an independent statement of each job's result in the tests. Money,
shares and rates are divided in exact integer arithmetic (amounts carry four
decimal places), because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from tidewell.plans.staging import STAGING_RULES
from tidewell.sources.schemas import RAW_KEYS, raw_columns

AS_OF = "DATE '2025-06-30'"
RUN_TS = "TIMESTAMP '2025-07-01 00:00:00'"
VALID_AT = "TIMESTAMP '2024-07-01 00:00:00'"


def staged(table: str) -> str:
    """SELECT that stages a raw table (trim blanks, upper-case codes)."""
    rules = STAGING_RULES[table]
    cols = []
    for c in raw_columns(table):
        if c in rules.get("upper", ()):
            cols.append(f"upper(trim({c})) AS {c}")
        elif c in rules.get("trim", ()):
            cols.append(f"trim({c}) AS {c}")
        elif c in rules.get("lower", ()):
            cols.append(f"lower(trim({c})) AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


def latest(source: str, key: str, extra: str = "") -> str:
    """Newest row per key of ``source`` (a table or a parenthesised SELECT)."""
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY modified_date DESC NULLS LAST, _loaded_at DESC{extra}, "
            f"_row_hash DESC) AS rn_ FROM {source}) WHERE rn_ = 1")


def lookup(source: str, by: str, own_key: str) -> str:
    """Newest row per foreign key ``by``, ignoring NULL keys."""
    return (f"SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {by} "
            f"ORDER BY modified_date DESC NULLS LAST, _loaded_at DESC, {own_key} DESC, "
            f"_row_hash DESC) AS rn_ FROM {source} WHERE {by} IS NOT NULL) WHERE rn_ = 1")


def stg_latest(table: str) -> str:
    return latest(f"({staged(table)})", RAW_KEYS[table])


def hashed(col: str) -> str:
    return f"sha256(coalesce(trim(CAST({col} AS VARCHAR)), ''))"


def units(expr: str) -> str:
    """A DECIMAL(18,4)-valued expression as an exact integer count of 1/10000."""
    return f"CAST(({expr}) * 10000 AS HUGEINT)"


def ratio(num: str, den: str, scale: int = 2) -> str:
    """round(num / den, scale) half away from zero, for exact integers num and den > 0."""
    f = 10 ** scale
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) * {f} + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) * {f} + ({den})) // (2 * ({den}))) END)")


def scaled(int_expr: str, scale: int) -> str:
    """An integer count of 10^-scale units as DECIMAL(18, scale)."""
    unit = f"{1 / 10 ** scale:.{scale}f}"
    return (f"CAST(CAST({int_expr} AS DECIMAL(18,0)) * CAST('{unit}' AS DECIMAL(3,{scale})) "
            f"AS DECIMAL(18,{scale}))")


def guarded(num: str, den: str, scale: int = 2) -> str:
    """Ratio of two DECIMAL(18,4) expressions when den > 0, else 0; NULL num gives NULL."""
    return (f"(CASE WHEN ({den}) > 0 THEN {scaled(ratio(units(num), units(den), scale), scale)} "
            f"ELSE CAST(0 AS DECIMAL(18,{scale})) END)")


def clamp(col: str, scale: int) -> str:
    return f"CAST(CASE WHEN {col} < 0 THEN 0 ELSE round({col}, {scale}) END AS DECIMAL(18,{scale}))"


def zip_fix(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{5}}(-[0-9]{{4}})?') THEN {col} "
            f"ELSE lpad(regexp_replace({col}, '[^0-9]', '', 'g'), 5, '0') END")


def age(dob: str) -> str:
    return (f"CAST(year({AS_OF}) - year({dob}) - CASE WHEN month({AS_OF}) < month({dob}) OR "
            f"(month({AS_OF}) = month({dob}) AND day({AS_OF}) < day({dob})) THEN 1 ELSE 0 END "
            "AS INTEGER)")


def days(a: str, b: str) -> str:
    return f"CAST(date_diff('day', {a}, {b}) AS INTEGER)"


# -- intermediate tables ------------------------------------------------------

PATIENT_HISTORY = f"""
WITH s AS ({staged('raw_patients')}),
h AS (
  SELECT *, coalesce(created_date, _loaded_at) AS effective_from,
         CAST(row_number() OVER w AS INTEGER) AS version_number,
         lag(coalesce(created_date, _loaded_at)) OVER w AS effective_to
  FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY modified_date DESC NULLS LAST,
                      _loaded_at DESC, _row_hash DESC))
SELECT patient_id, version_number, first_name, last_name, first_name || ' ' || last_name AS full_name,
       date_of_birth, {age('date_of_birth')} AS age,
       CASE WHEN {age('date_of_birth')} BETWEEN 0 AND 120 THEN {age('date_of_birth')} END AS age_validated,
       gender, primary_diagnosis_code, primary_diagnosis_desc, payer_type, payer_name,
       medicare_id, medicaid_id, city, state, {zip_fix('zip_code')} AS zip_code, county,
       attending_physician_npi, attending_physician_name, status, effective_from, effective_to,
       version_number = 1 AS is_current, _loaded_at, _row_hash
FROM h
"""

REFERRAL_FUNNEL = f"""
WITH r AS ({stg_latest('raw_referrals')}),
a AS ({lookup(f"({staged('raw_admissions')})", 'referral_id', 'admission_id')})
SELECT r.referral_id, r.patient_id, r.referral_date, r.referral_source, r.referral_source_type,
       r.referring_physician_npi, r.referring_physician_name, r.referring_facility_name,
       r.referral_status, r.referral_outcome, r.facility_id, r.primary_diagnosis_code,
       r.payer_type, r.contact_date, r.evaluation_date, r.conversion_date, r.decline_reason,
       r.pending_reason, a.admission_id, a.episode_id, a.admission_date, a.admission_type,
       a.level_of_care, a.status AS admission_status,
       {days('r.referral_date', 'r.contact_date')} AS days_to_contact,
       {days('r.referral_date', 'r.evaluation_date')} AS days_to_evaluation,
       {days('r.referral_date', 'r.conversion_date')} AS days_to_conversion,
       {days('r.referral_date', 'a.admission_date')} AS days_referral_to_admission,
       r.contact_date IS NOT NULL AS is_contacted, r.evaluation_date IS NOT NULL AS is_evaluated,
       a.referral_id IS NOT NULL AS is_converted,
       coalesce(r.referral_status = 'PENDING', false) AS is_pending,
       coalesce(r.referral_outcome = 'DECLINED', false) AS is_declined,
       CASE WHEN a.referral_id IS NOT NULL THEN 'CONVERTED'
            WHEN r.referral_outcome = 'DECLINED' THEN 'DECLINED'
            WHEN r.referral_status = 'PENDING' THEN 'PENDING'
            ELSE r.referral_status END AS funnel_stage,
       r._loaded_at, r._row_hash
FROM r LEFT JOIN a ON r.referral_id = a.referral_id
"""

_EPISODE_COLS = ("episode_id, patient_id, facility_id, episode_start_date, episode_end_date, "
                 "episode_type, benefit_period, certification_start_date, certification_end_date, "
                 "recertification_date, level_of_care, primary_diagnosis_code, "
                 "primary_diagnosis_desc, payer_type, payer_name, election_date, revocation_date")

_EPISODE_LATEST = f"""
SELECT {_EPISODE_COLS},
       {days('episode_start_date', f'coalesce(episode_end_date, {AS_OF})')} AS length_of_stay,
       coalesce(episode_end_date IS NULL AND status = 'ACTIVE', false) AS is_active,
       status, _loaded_at, _row_hash
FROM ({stg_latest('raw_episodes')})
"""

EPISODES_ENRICHED = f"""
WITH e AS ({_EPISODE_LATEST}),
raw_e AS ({stg_latest('raw_episodes')}),
a AS ({lookup(f"({staged('raw_admissions')})", 'episode_id', 'admission_id')}),
d AS ({lookup(f"({staged('raw_discharges')})", 'episode_id', 'discharge_id')})
SELECT {', '.join('e.' + c.strip() for c in _EPISODE_COLS.split(','))},
       e.length_of_stay,
       {days('e.certification_start_date', 'e.certification_end_date')} AS certification_days,
       a.admission_id, a.admission_date, a.admission_type, a.admission_source,
       d.discharge_id, d.discharge_date, d.discharge_reason, d.discharge_disposition,
       CASE WHEN d.discharge_date IS NOT NULL THEN 'DISCHARGED' WHEN e.is_active THEN 'ACTIVE'
            WHEN e.revocation_date IS NOT NULL THEN 'REVOKED' ELSE e.status END
         AS episode_lifecycle_status,
       e.is_active, a.episode_id IS NOT NULL AS has_admission,
       d.episode_id IS NOT NULL AS has_discharge, e.status, e._loaded_at, e._row_hash
FROM e LEFT JOIN a ON e.episode_id = a.episode_id LEFT JOIN d ON e.episode_id = d.episode_id
"""

_MINUTES = ("CASE WHEN v.visit_start_time IS NOT NULL AND v.visit_end_time IS NOT NULL AND "
            "v.visit_end_time > v.visit_start_time THEN "
            "date_diff('minute', v.visit_start_time, v.visit_end_time) END")

VISITS_ENRICHED = f"""
WITH v AS ({stg_latest('raw_visits')}),
s AS ({lookup(f"({staged('raw_staff')})", 'staff_id', 'staff_id')})
SELECT v.visit_id, v.patient_id, v.episode_id, v.staff_id, s.first_name || ' ' || s.last_name AS staff_name,
       coalesce(v.discipline, s.discipline) AS discipline, s.role AS staff_role, v.facility_id,
       v.visit_date, v.visit_start_time, v.visit_end_time,
       CAST({_MINUTES} AS BIGINT) AS visit_duration_minutes,
       {scaled(ratio(_MINUTES, '60'), 2)} AS visit_duration_hours,
       coalesce(v.visit_end_time < v.visit_start_time, false) AS has_time_anomaly,
       v.visit_type, v.visit_status,
       CAST(CASE WHEN v.mileage < 0 OR v.mileage > 500 THEN NULL ELSE round(v.mileage, 1) END
            AS DECIMAL(18,1)) AS mileage,
       coalesce(v.mileage < 0 OR v.mileage > 500, false) AS has_mileage_anomaly,
       v._loaded_at, v._row_hash
FROM v LEFT JOIN s ON v.staff_id = s.staff_id
"""


def _billing(episodes: str) -> str:
    return f"""
WITH c AS ({stg_latest('raw_billing_claims')}),
e AS ({episodes})
SELECT c.claim_id, c.patient_id, c.episode_id, c.facility_id, c.claim_type, c.claim_status,
       c.service_from_date, c.service_to_date,
       {days('c.service_from_date', 'c.service_to_date')} AS service_days,
       coalesce(c.level_of_care, e.level_of_care) AS level_of_care, c.revenue_code, c.hcpcs_code,
       {clamp('c.billed_amount', 2)} AS billed_amount,
       {clamp('c.allowed_amount', 2)} AS allowed_amount,
       {clamp('c.paid_amount', 2)} AS paid_amount,
       CAST(round(abs(c.adjustment_amount), 2) AS DECIMAL(18,2)) AS adjustment_amount,
       {guarded('c.paid_amount', 'c.billed_amount')} AS payment_rate,
       {guarded('c.adjustment_amount', 'c.billed_amount')} AS adjustment_rate,
       coalesce(c.payer_type, e.payer_type) AS payer_type, c.payer_name, c.submission_date,
       c.payment_date, {days('c.submission_date', 'c.payment_date')} AS days_to_payment,
       coalesce(date_diff('day', c.submission_date, c.payment_date) < 0, false) AS has_date_anomaly,
       c.denial_reason_code, c.denial_reason_code IS NOT NULL AS is_denied,
       e.episode_start_date, e.episode_end_date, c._loaded_at, c._row_hash
FROM c LEFT JOIN e ON c.episode_id = e.episode_id
"""


BILLING_ENRICHED = _billing(staged("raw_episodes"))
BILLING_LATEST_EPISODE = _billing(latest(f"({staged('raw_episodes')})", "episode_id"))

_CENSUS_COLS = ("census_id, census_date, patient_id, episode_id, facility_id, level_of_care, "
                "service_type, payer_type, payer_name, attending_physician_npi, "
                "primary_nurse_id, status, _loaded_at, _row_hash")


def _census_mix() -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE level_of_care = '{v}') AS facility_{v.lower()}_count"
                       for v in ("ROUTINE", "CONTINUOUS", "RESPITE", "GIP"))
    pcts = ", ".join(
        f"{scaled(ratio(f't.facility_{v}_count', 't.facility_daily_census'), 2)} "
        f"AS facility_{v}_pct" for v in ("routine", "continuous", "respite", "gip"))
    cnames = ", ".join(f"t.facility_{v}_count" for v in ("routine", "continuous", "respite", "gip"))
    return f"""
WITH c AS (SELECT {_CENSUS_COLS} FROM ({stg_latest('raw_census')})),
t AS (SELECT census_date, facility_id, count(*) AS facility_daily_census, {counts}
      FROM c WHERE census_date IS NOT NULL AND facility_id IS NOT NULL
      GROUP BY census_date, facility_id)
SELECT {', '.join('c.' + x.strip() for x in _CENSUS_COLS.split(','))},
       t.facility_daily_census, {cnames}, {pcts}
FROM c LEFT JOIN t ON c.census_date = t.census_date AND c.facility_id = t.facility_id
"""


CENSUS_FACILITY_MIX = _census_mix()

_BUDGET_IDS = "budget_id, facility_id, budget_year, budget_month, budget_date"

BUDGET_TARGETS = f"""
SELECT {_BUDGET_IDS}, {clamp('adc_budget', 2)} AS adc_budget,
       {clamp('admissions_budget', 0)} AS admissions_budget,
       {clamp('discharges_budget', 0)} AS discharges_budget,
       {clamp('referrals_budget', 0)} AS referrals_budget,
       {clamp('revenue_budget', 2)} AS revenue_budget,
       {clamp('expense_budget', 2)} AS expense_budget, {clamp('fte_budget', 2)} AS fte_budget,
       CAST(round(revenue_budget - expense_budget, 2) AS DECIMAL(18,2)) AS net_margin_budget,
       {guarded('revenue_budget - expense_budget', 'revenue_budget')} AS margin_pct,
       _loaded_at, _row_hash
FROM ({latest('raw_budget', 'budget_id')})
"""

BUDGET_METRICS_LONG = f"""
WITH b AS ({latest('raw_budget', 'budget_id')}),
w AS (
  SELECT {_BUDGET_IDS}, _loaded_at, _row_hash,
    CAST({clamp('adc_budget', 2)} AS DOUBLE) AS adc_budget,
    CAST(CASE WHEN admissions_budget < 0 THEN 0 ELSE admissions_budget END AS DOUBLE) AS admissions_budget,
    CAST(CASE WHEN discharges_budget < 0 THEN 0 ELSE discharges_budget END AS DOUBLE) AS discharges_budget,
    CAST(CASE WHEN referrals_budget < 0 THEN 0 ELSE referrals_budget END AS DOUBLE) AS referrals_budget,
    CAST({clamp('revenue_budget', 2)} AS DOUBLE) AS revenue_budget,
    CAST({clamp('expense_budget', 2)} AS DOUBLE) AS expense_budget,
    CAST({clamp('fte_budget', 2)} AS DOUBLE) AS fte_budget,
    CAST(round(revenue_budget - expense_budget, 2) AS DOUBLE) AS net_margin_budget,
    CAST({guarded('revenue_budget - expense_budget', 'revenue_budget')} AS DOUBLE) AS margin_pct,
    CAST(CASE WHEN adc_budget > 0 THEN {scaled(ratio(units('revenue_budget'), units('adc_budget') + ' * day(last_day(budget_date))'), 2)}
         ELSE 0 END AS DOUBLE) AS revenue_per_patient_day
  FROM b)
SELECT {_BUDGET_IDS}, upper(metric_name) AS metric_name, metric_value, _loaded_at, _row_hash
FROM w UNPIVOT (metric_value FOR metric_name IN (adc_budget, admissions_budget,
  discharges_budget, referrals_budget, revenue_budget, expense_budget, fte_budget,
  net_margin_budget, margin_pct, revenue_per_patient_day))
WHERE metric_value IS NOT NULL
"""

STAGE_MEDICATIONS = staged("raw_medications")

# -- marts ---------------------------------------------------------------------


def _fact(fact: str, source: str) -> str:
    from tidewell.plans.marts import FACTS, pk_name

    key, cols = FACTS[fact]
    return (f"SELECT {hashed(key)} AS {pk_name(fact)}, {', '.join(cols)}, "
            f"{RUN_TS} AS _updated_at, _row_hash FROM ({source})")


DIM_PATIENTS = f"""
SELECT {hashed('patient_id')} AS pk_patient, patient_id, first_name, last_name, full_name,
       date_of_birth, age_validated AS age, gender, primary_diagnosis_code,
       primary_diagnosis_desc, payer_type, payer_name, medicare_id, medicaid_id, city, state,
       zip_code, county, attending_physician_npi, attending_physician_name, status, is_current,
       effective_from, effective_to, _loaded_at, {RUN_TS} AS _updated_at, _row_hash
FROM ({PATIENT_HISTORY}) WHERE is_current
"""

DIM_FACILITIES = f"""
SELECT {hashed('facility_id')} AS pk_facility, facility_id, facility_name, facility_type, npi,
       ccn, city, state, zip_code, county, region, total_bed_capacity, ipu_bed_capacity, status,
       true AS is_current, coalesce(created_date, _loaded_at) AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to, _loaded_at, {RUN_TS} AS _updated_at, _row_hash
FROM ({stg_latest('raw_facilities')})
"""

DIM_STAFF = f"""
SELECT {hashed('staff_id')} AS pk_staff, staff_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name, discipline, role, npi, facility_id,
       hire_date, termination_date, status, true AS is_current,
       coalesce(created_date, _loaded_at) AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to, _loaded_at, {RUN_TS} AS _updated_at, _row_hash
FROM ({stg_latest('raw_staff')})
"""

_REFERRALS_LATEST = f"""
SELECT *, {days('referral_date', 'contact_date')} AS days_to_contact,
       {days('referral_date', 'evaluation_date')} AS days_to_evaluation,
       {days('referral_date', 'conversion_date')} AS days_to_conversion,
       converted_to_admission_id IS NOT NULL AS is_converted,
       coalesce(referral_status = 'PENDING', false) AS is_pending
FROM ({stg_latest('raw_referrals')})
"""

FACT_ADMISSIONS = _fact("fact_admissions", stg_latest("raw_admissions"))
FACT_DISCHARGES = _fact("fact_discharges", stg_latest("raw_discharges"))
FACT_REFERRALS = _fact("fact_referrals", _REFERRALS_LATEST).replace(
    ", status, _loaded_at,", ", referral_status AS status, _loaded_at,")
FACT_EPISODES = _fact("fact_episodes", _EPISODE_LATEST)
FACT_VISITS = _fact("fact_visits", VISITS_ENRICHED)
FACT_BILLING = _fact("fact_billing", BILLING_LATEST_EPISODE)
FACT_CENSUS = _fact("fact_census", stg_latest("raw_census"))
FACT_BUDGET = _fact("fact_budget", BUDGET_TARGETS)

# -- checks ---------------------------------------------------------------------


def _key_rules(model: str, table_sql: str, not_null: tuple, unique: tuple) -> list[str]:
    parts = [f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS check_name, "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM ({table_sql})"
             for c in not_null]
    parts += [f"SELECT '{model}' AS model, '{c}' AS column_name, 'unique' AS check_name, "
              f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {c} FROM ({table_sql}) "
              f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)" for c in unique]
    return parts


def _staging_key_checks() -> str:
    from tidewell.plans.checks import STAGED_KEY_TABLES

    parts = []
    for t in STAGED_KEY_TABLES:
        k = RAW_KEYS[t]
        parts += _key_rules("stg_" + t[len("raw_"):], t, (k,), (k,))
    return "\nUNION ALL\n".join(parts)


STAGING_KEY_CHECKS = _staging_key_checks()

RELATIONSHIP_CHECKS = f"""
WITH d AS (SELECT DISTINCT patient_id FROM ({DIM_PATIENTS}))
SELECT 'fact_census' AS model, 'patient_id' AS column_name, CAST(count(*) AS BIGINT) AS failures
FROM ({FACT_CENSUS}) f WHERE f.patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.patient_id = f.patient_id)
UNION ALL
SELECT 'fact_admissions', 'patient_id', CAST(count(*) AS BIGINT)
FROM ({FACT_ADMISSIONS}) f WHERE f.patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.patient_id = f.patient_id)
"""

CHECK_CURRENT_PATIENTS_IN_DIM = f"""
SELECT patient_id FROM ({PATIENT_HISTORY}) h
WHERE is_current AND patient_id NOT IN (SELECT patient_id FROM ({DIM_PATIENTS}))
"""

CHECK_BUDGET_UNPIVOT_COMPLETE = f"""
WITH n AS (SELECT budget_id, count(*) AS unpivot_rows FROM ({BUDGET_METRICS_LONG}) GROUP BY budget_id)
SELECT t.budget_id, CAST(n.unpivot_rows AS BIGINT) AS unpivot_rows, 10 AS expected_metrics
FROM ({BUDGET_TARGETS}) t LEFT JOIN n ON t.budget_id = n.budget_id
WHERE n.unpivot_rows IS NULL OR n.unpivot_rows <> 10
"""

CHECK_CENSUS_COUNTS_SUM = f"""
SELECT census_date, facility_id,
       CAST(facility_routine_count + facility_continuous_count + facility_respite_count
            + facility_gip_count AS BIGINT) AS loc_sum, facility_daily_census
FROM ({CENSUS_FACILITY_MIX})
WHERE facility_routine_count + facility_continuous_count + facility_respite_count
      + facility_gip_count <> facility_daily_census
"""

CHECK_FUNNEL_MATCHES_REFERRALS = f"""
SELECT f.referral_id, f.funnel_stage FROM ({REFERRAL_FUNNEL}) f
WHERE NOT EXISTS (SELECT 1 FROM ({FACT_REFERRALS}) r WHERE r.referral_id = f.referral_id)
"""

CHECK_NO_EPISODES_LOST = f"""
SELECT episode_id FROM ({EPISODES_ENRICHED})
WHERE episode_id NOT IN (SELECT episode_id FROM ({_EPISODE_LATEST}))
"""

CHECK_NO_NEGATIVE_BILLING = f"""
SELECT claim_id, billed_amount, paid_amount, adjustment_amount FROM ({BILLING_ENRICHED})
WHERE billed_amount < 0 OR paid_amount < 0
"""

ACCEPTED_VALUES_CHECKS = f"""
SELECT 'episodes_enriched' AS model, 'episode_lifecycle_status' AS column_name,
       episode_lifecycle_status AS value, CAST(count(*) AS BIGINT) AS n
FROM ({EPISODES_ENRICHED}) WHERE episode_lifecycle_status IS NOT NULL AND
  episode_lifecycle_status NOT IN ('ACTIVE','DISCHARGED','REVOKED','PENDING','CLOSED','EXPIRED')
GROUP BY episode_lifecycle_status
UNION ALL
SELECT 'referral_admission_funnel', 'funnel_stage', funnel_stage, CAST(count(*) AS BIGINT)
FROM ({REFERRAL_FUNNEL}) WHERE funnel_stage IS NOT NULL AND
  funnel_stage NOT IN ('CONVERTED','DECLINED','PENDING','ACCEPTED','CANCELLED','WITHDRAWN')
GROUP BY funnel_stage
UNION ALL
SELECT 'fact_referrals', 'is_converted', CAST(is_converted AS VARCHAR), CAST(count(*) AS BIGINT)
FROM ({FACT_REFERRALS}) WHERE is_converted IS NOT NULL
  AND CAST(is_converted AS VARCHAR) NOT IN ('true', 'false')
GROUP BY is_converted
"""

# -- reports --------------------------------------------------------------------


def _orphans() -> str:
    from tidewell.plans.reports import FOREIGN_KEYS

    parts = []
    for child, col, parent in FOREIGN_KEYS:
        pk = RAW_KEYS[parent]
        parts.append(f"""
SELECT '{child}' AS child_table, '{col}' AS column_name, '{parent}' AS parent_table,
       CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})) AS BIGINT) AS orphans
FROM ({latest(child, RAW_KEYS[child])}) c""")
    return "\nUNION ALL\n".join(parts)


ORPHAN_FOREIGN_KEYS = _orphans()

FACILITY_MONTHLY_ADC_VS_BUDGET = f"""
WITH c AS ({latest('raw_census', 'census_id')}),
d AS (SELECT facility_id, year(census_date) AS y, month(census_date) AS m, count(*) AS n
      FROM c WHERE census_date IS NOT NULL AND facility_id IS NOT NULL GROUP BY ALL),
t AS ({BUDGET_TARGETS}),
j AS (SELECT t.*, CAST(coalesce(d.n, 0) AS BIGINT) AS patient_days,
             CAST(day(last_day(make_date(t.budget_year, t.budget_month, 1))) AS INTEGER) AS days_in_month
      FROM t LEFT JOIN d ON t.facility_id = d.facility_id AND t.budget_year = d.y
                        AND t.budget_month = d.m)
SELECT budget_id, facility_id, budget_year, budget_month, adc_budget, patient_days, days_in_month,
       {scaled(ratio('patient_days', 'days_in_month'), 2)} AS actual_adc,
       CAST({scaled(ratio('patient_days', 'days_in_month'), 2)} - adc_budget AS DECIMAL(18,2)) AS adc_variance
FROM j
"""

REFERRAL_CONVERSION_BY_SOURCE_MONTH = f"""
SELECT referral_source_type, CAST(date_trunc('month', referral_date) AS DATE) AS referral_month,
       CAST(count(*) AS BIGINT) AS referrals,
       CAST(count(*) FILTER (WHERE is_converted) AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE is_declined) AS BIGINT) AS declined,
       CAST(count(*) FILTER (WHERE is_pending) AS BIGINT) AS pending,
       {scaled(ratio('count(*) FILTER (WHERE is_converted)', 'count(*)'), 2)} AS conversion_rate
FROM ({REFERRAL_FUNNEL}) GROUP BY ALL
"""

VISIT_HOURS_BY_STAFF_MONTH = f"""
SELECT staff_id, CAST(date_trunc('month', visit_date) AS DATE) AS visit_month,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE visit_status = 'COMPLETED') AS BIGINT) AS completed,
       CAST(coalesce(sum(visit_duration_minutes), 0) AS BIGINT) AS total_minutes,
       {scaled(ratio('coalesce(sum(visit_duration_minutes), 0)', '60'), 2)} AS total_hours,
       CAST(coalesce(sum(mileage), 0) AS DECIMAL(18,1)) AS total_mileage,
       CAST(count(*) FILTER (WHERE has_time_anomaly OR has_mileage_anomaly) AS BIGINT) AS anomalies
FROM ({VISITS_ENRICHED}) GROUP BY ALL
"""

BILLING_COLLECTIONS_BY_PAYER_MONTH = f"""
WITH c AS (SELECT payer_type, CAST(date_trunc('month', submission_date) AS DATE) AS submission_month,
                  {clamp('billed_amount', 2)} AS b, {clamp('paid_amount', 2)} AS p,
                  denial_reason_code FROM ({stg_latest('raw_billing_claims')})),
g AS (SELECT payer_type, submission_month, CAST(count(*) AS BIGINT) AS claims,
             CAST(coalesce(sum(b), 0) AS DECIMAL(18,2)) AS billed_total,
             CAST(coalesce(sum(p), 0) AS DECIMAL(18,2)) AS paid_total,
             CAST(count(*) FILTER (WHERE denial_reason_code IS NOT NULL) AS BIGINT) AS denied
      FROM c GROUP BY ALL)
SELECT *, {guarded('paid_total', 'billed_total')} AS collection_rate FROM g
"""

PATIENTS_VALID_AT = f"""
SELECT patient_id, version_number, full_name, date_of_birth, age_validated, status, zip_code,
       effective_from, effective_to, is_current
FROM ({PATIENT_HISTORY})
WHERE effective_from <= {VALID_AT} AND (effective_to IS NULL OR {VALID_AT} < effective_to)
"""


def _auto(tables: dict[str, tuple[str, str | None, str, str]]) -> str:
    parts = []
    for table, (key, time_col, kind, name) in tables.items():
        order = f"{time_col} DESC NULLS LAST" if time_col else key
        n_int = f"(SELECT count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) FROM {table})"
        parts.append(f"SELECT '{table}' AS table_name, 'staging' AS layer, 'stg_{table}' AS model_name, "
                     f"CAST(count(*) AS BIGINT) AS row_count FROM {table}")
        parts.append(f"SELECT '{table}', 'intermediate', 'int_{table}_deduplicated', "
                     f"CAST({n_int} AS BIGINT)")
        parts.append(f"SELECT '{table}', 'mart', '{kind}_{name}', CAST({n_int} AS BIGINT)")
        del order
    return "\nUNION ALL\n".join(parts)


AUTO_BUILD_RAW_TABLES = _auto({
    t: (RAW_KEYS[t], "modified_date",
        "dim" if any(w in t.upper() for w in ("PATIENT", "STAFF", "FACILITY")) else "fact",
        t[len("raw_"):])
    for t in ("raw_patients", "raw_facilities", "raw_staff", "raw_referrals", "raw_admissions",
              "raw_episodes", "raw_discharges", "raw_census", "raw_visits",
              "raw_billing_claims", "raw_budget", "raw_medications")})

AUTO_BUILD_TPCH_TABLES = _auto({
    "customer": ("c_custkey", None, "dim", "customer"),
    "orders": ("o_orderkey", "o_orderdate", "fact", "orders"),
    "lineitem": ("l_orderkey", "l_shipdate", "dim", "lineitem"),
})
