"""What the care reports return, stated in SQL over the raw tables (DuckDB dialect)."""

_NEWEST = "ORDER BY modified_date DESC NULLS LAST, _loaded_at DESC) = 1"

_VISITS = f"""
staff AS (SELECT staff_id, upper(trim(discipline, ' ')) AS discipline FROM raw_staff
          QUALIFY row_number() OVER (PARTITION BY staff_id {_NEWEST}),
newest_visits AS (SELECT * FROM raw_visits
                  QUALIFY row_number() OVER (PARTITION BY visit_id {_NEWEST}),
visits AS (SELECT v.episode_id, v.visit_date, upper(trim(v.visit_type, ' ')) AS visit_type,
                  coalesce(upper(trim(v.discipline, ' ')), s.discipline) AS discipline
           FROM newest_visits v LEFT JOIN staff s USING (staff_id)
           WHERE upper(trim(v.visit_status, ' ')) = 'COMPLETED')
"""

UNBILLED_PATIENT_DAYS = f"""
WITH claims AS (SELECT * FROM raw_billing_claims
                QUALIFY row_number() OVER (PARTITION BY claim_id {_NEWEST}),
census AS (SELECT * FROM raw_census
           QUALIFY row_number() OVER (PARTITION BY census_id {_NEWEST}),
open_days AS (
  SELECT DISTINCT episode_id, census_date AS day FROM census c
  WHERE episode_id IS NOT NULL AND census_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM claims b WHERE b.episode_id = c.episode_id
    AND c.census_date BETWEEN b.service_from_date AND b.service_to_date)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY episode_id ORDER BY day) AS INT)
                AS run FROM open_days)
SELECT episode_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days
FROM runs GROUP BY episode_id, run
"""

CARE_PLAN_VISIT_ADHERENCE = f"""
WITH {_VISITS},
newest AS (SELECT * FROM raw_care_plans
           QUALIFY row_number() OVER (PARTITION BY care_plan_id {_NEWEST}),
plans AS (SELECT care_plan_id, episode_id, upper(trim(discipline, ' ')) AS discipline,
    effective_date, review_date,
    CASE WHEN regexp_full_match(upper(trim(visit_frequency, ' ')), '[0-9]X/WEEK')
         THEN CAST(left(trim(visit_frequency, ' '), 1) AS INT)
         WHEN upper(trim(visit_frequency, ' ')) = 'DAILY' THEN 7 END AS weekly_visits
  FROM newest),
counted AS (SELECT p.*,
    CASE WHEN review_date > effective_date THEN CAST(round(
      CAST(weekly_visits * (review_date - effective_date) AS DOUBLE) / 7, 2) AS DECIMAL(18,2))
    END AS planned_visits,
    (SELECT count(*) FROM visits v WHERE v.episode_id = p.episode_id
     AND v.discipline = p.discipline AND v.visit_date >= p.effective_date
     AND v.visit_date < p.review_date) AS completed_visits
  FROM plans p)
SELECT care_plan_id, episode_id, discipline, weekly_visits, planned_visits, completed_visits,
       CASE WHEN planned_visits > 0 THEN CAST(round(
         CAST(completed_visits AS DOUBLE) / CAST(planned_visits AS DOUBLE) + 1e-9, 2)
         AS DECIMAL(18,2)) END AS adherence
FROM counted
"""

LAST_DAYS_OF_LIFE_VISITS = f"""
WITH {_VISITS},
deaths AS (SELECT * FROM (SELECT * FROM raw_discharges
             QUALIFY row_number() OVER (PARTITION BY discharge_id {_NEWEST})
           WHERE death_date IS NOT NULL),
seen AS (SELECT facility_id, CAST(date_trunc('month', death_date) AS DATE) AS death_month,
    (SELECT count(DISTINCT visit_date) FROM visits v WHERE v.episode_id = d.episode_id
     AND v.visit_date BETWEEN d.death_date - 2 AND d.death_date
     AND v.discipline IN ('RN', 'MSW') AND coalesce(v.visit_type, '') <> 'TELEHEALTH') AS days
  FROM deaths d)
SELECT facility_id, death_month, count(*) AS deaths, count(*) FILTER (days >= 2) AS met,
       CAST(round(count(*) FILTER (days >= 2) / count(*) + 1e-9, 2) AS DECIMAL(18,2)) AS met_share
FROM seen GROUP BY ALL
"""

FUNCTIONAL_DECLINE_BY_EPISODE = f"""
WITH newest AS (SELECT * FROM raw_clinical_assessments
                QUALIFY row_number() OVER (PARTITION BY assessment_id {_NEWEST}),
daily AS (SELECT episode_id, assessment_date AS day, min(pps_score) AS pps FROM newest
  WHERE episode_id IS NOT NULL AND assessment_date IS NOT NULL
    AND upper(trim(status, ' ')) = 'COMPLETED' AND pps_score IN (SELECT * FROM range(0, 101, 10))
  GROUP BY ALL),
placed AS (SELECT *, day - DATE '2020-01-01' AS x FROM daily)
SELECT episode_id, count(*) AS assessed_days, min(day) AS first_date,
       arg_min(pps, day) AS first_pps, max(day) AS last_date, arg_max(pps, day) AS last_pps,
       arg_max(pps, day) - arg_min(pps, day) AS pps_change,
       CASE WHEN count(*) > 1 THEN round(
         regr_intercept(pps, x) + regr_slope(pps, x) * (max(x) + 30), 6) END AS projected_pps
FROM placed GROUP BY episode_id
"""

DIAGNOSIS_COMORBIDITY_PAIRS = f"""
WITH newest AS (SELECT * FROM raw_diagnoses
                QUALIFY row_number() OVER (PARTITION BY diagnosis_id {_NEWEST}),
has AS (SELECT DISTINCT patient_id, upper(trim(icd10_code, ' ')) AS code FROM newest
  WHERE patient_id IS NOT NULL AND trim(icd10_code, ' ') <> ''
    AND coalesce(upper(trim(status, ' ')), '') <> 'ENTERED_IN_ERROR'),
each AS (SELECT code, count(*) AS n FROM has GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, any_value(x.n) AS patients_a,
       any_value(y.n) AS patients_b, count(*) AS patients_both,
       count(*) * (SELECT count(DISTINCT patient_id) FROM has)::DOUBLE
         / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.code < b.code
JOIN each x ON x.code = a.code JOIN each y ON y.code = b.code
GROUP BY a.code, b.code
"""

BUILD_FACT_STAFFING = f"""
WITH staff AS (SELECT * FROM raw_staff QUALIFY row_number() OVER (PARTITION BY staff_id {_NEWEST}),
visits AS (SELECT * FROM raw_visits QUALIFY row_number() OVER (PARTITION BY visit_id {_NEWEST}),
budgets AS (SELECT *, make_date(budget_year, budget_month, 1) AS first_day FROM raw_budget
            QUALIFY row_number() OVER (PARTITION BY budget_id {_NEWEST}),
done AS (SELECT *, CASE WHEN visit_end_time > visit_start_time THEN
                   date_diff('minute', visit_start_time, visit_end_time) END AS minutes
         FROM visits WHERE upper(trim(visit_status, ' ')) = 'COMPLETED'),
facts AS (
  SELECT budget_id, facility_id, budget_year, budget_month,
    (SELECT count(*) FROM staff s WHERE s.facility_id = b.facility_id
     AND hire_date <= last_day(first_day)
     AND (termination_date IS NULL OR termination_date > last_day(first_day))) AS staff_employed,
    (SELECT count(DISTINCT staff_id) FROM done v WHERE v.facility_id = b.facility_id
     AND date_trunc('month', visit_date) = first_day) AS visiting_staff,
    (SELECT CAST(coalesce(sum(minutes), 0) AS BIGINT) FROM done v
     WHERE v.facility_id = b.facility_id
     AND date_trunc('month', visit_date) = first_day) AS visit_minutes,
    CASE WHEN fte_budget < 0 THEN 0 ELSE round(fte_budget, 2) END AS fte_budget
  FROM budgets b)
SELECT *, CASE WHEN fte_budget > 0 THEN
            CAST(floor(staff_employed * 100 / fte_budget + 0.5) / 100 AS DECIMAL(18, 2)) END
          AS fill_rate FROM facts
"""
