"""What the reports on records return, stated in SQL over the raw tables (DuckDB dialect)."""


def _latest(table: str, key: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY modified_date DESC NULLS LAST, _loaded_at DESC) = 1)")


PATIENT_CARE_TIMELINE = f"""
WITH events AS (
  SELECT patient_id, 1 AS o, 'REFERRAL' AS event_type, referral_date AS event_date,
         referral_id AS record_id, facility_id FROM {_latest('raw_referrals', 'referral_id')}
  UNION ALL SELECT patient_id, 2, 'ADMISSION', admission_date, admission_id, facility_id
  FROM {_latest('raw_admissions', 'admission_id')}
  UNION ALL SELECT patient_id, 3, 'EPISODE_START', episode_start_date, episode_id, facility_id
  FROM {_latest('raw_episodes', 'episode_id')}
  UNION ALL SELECT patient_id, 4, 'VISIT', visit_date, visit_id, facility_id
  FROM {_latest('raw_visits', 'visit_id')} WHERE upper(trim(visit_status, ' ')) = 'COMPLETED'
  UNION ALL SELECT patient_id, 5, 'EPISODE_END', episode_end_date, episode_id, facility_id
  FROM {_latest('raw_episodes', 'episode_id')}
  UNION ALL SELECT patient_id, 6, 'DISCHARGE', discharge_date, discharge_id, facility_id
  FROM {_latest('raw_discharges', 'discharge_id')}
  UNION ALL SELECT patient_id, 7, 'DEATH', death_date, discharge_id, facility_id
  FROM {_latest('raw_discharges', 'discharge_id')})
SELECT patient_id, CAST(row_number() OVER w AS INT) AS event_number, event_date, event_type,
       record_id, facility_id,
       CAST(event_date - lag(event_date) OVER w AS INT) AS days_since_previous,
       CAST(event_date - first_value(event_date) OVER w AS INT) AS days_since_first
FROM events WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, o, record_id)
"""

_UPPER = ("first_name", "last_name", "gender", "primary_diagnosis_code", "payer_type", "city",
          "state", "county", "status")
_TRIM = ("primary_diagnosis_desc", "payer_name", "zip_code", "attending_physician_name")
_PLAIN = ("date_of_birth", "medicare_id", "medicaid_id", "attending_physician_npi")
_VALUES = ([(c, f"upper(trim({c}, ' '))") for c in _UPPER] + [(c, f"trim({c}, ' ')") for c in _TRIM]
           + [(c, f"CAST({c} AS VARCHAR)") for c in _PLAIN])

PATIENT_CHANGES = f"""
WITH versions AS (SELECT DISTINCT ON (patient_id, modified_date, _loaded_at) *
                  FROM raw_patients),
steps AS ({' UNION ALL '.join(
    f"SELECT patient_id, CAST(row_number() OVER w AS INT) AS to_version, '{c}' AS column_name, "
    f"lag({value}) OVER w AS old_value, {value} AS new_value, _loaded_at AS loaded_at "
    "FROM versions WINDOW w AS (PARTITION BY patient_id "
    "ORDER BY modified_date NULLS FIRST, _loaded_at)" for c, value in _VALUES)})
SELECT * FROM steps WHERE to_version > 1 AND old_value IS DISTINCT FROM new_value
"""

CLAIMS_WITH_PATIENT_AS_OF_SERVICE = f"""
WITH found AS (
  SELECT c.claim_id, c.patient_id, c.service_from_date,
         upper(trim(c.payer_type, ' ')) AS claim_payer_type,
         upper(trim(p.payer_type, ' ')) AS patient_payer_type,
         upper(trim(p.status, ' ')) AS patient_status,
         coalesce(p.modified_date, p._loaded_at) AS valid_from
  FROM {_latest('raw_billing_claims', 'claim_id')} c
  LEFT JOIN raw_patients p ON p.patient_id = c.patient_id
    AND CAST(coalesce(p.modified_date, p._loaded_at) AS DATE) <= c.service_from_date
  QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY valid_from DESC NULLS LAST,
                             p.modified_date IS NULL, p._loaded_at DESC) = 1)
SELECT *, coalesce(claim_payer_type <> patient_payer_type, false) AS payer_differs FROM found
"""

OVERLAPPING_STAFF_VISITS = f"""
WITH visits AS (
  SELECT * FROM {_latest('raw_visits', 'visit_id')}
  WHERE visit_end_time > visit_start_time AND upper(trim(visit_status, ' ')) = 'COMPLETED')
SELECT a.visit_id AS visit_a, b.visit_id AS visit_b, a.staff_id, a.patient_id AS patient_a,
       b.patient_id AS patient_b, greatest(a.visit_start_time, b.visit_start_time) AS overlap_start,
       least(a.visit_end_time, b.visit_end_time) AS overlap_end
FROM visits a JOIN visits b ON a.staff_id = b.staff_id AND a.visit_id < b.visit_id
  AND a.visit_start_time < b.visit_end_time AND b.visit_start_time < a.visit_end_time
"""

COLLECTIONS_BY_PAYER_AND_SITE = f"""
WITH claims AS (
  SELECT upper(trim(payer_type, ' ')) AS payer_type, facility_id,
         greatest(round(allowed_amount, 2), 0) AS allowed, greatest(round(paid_amount, 2), 0) AS paid,
         allowed_amount, paid_amount
  FROM {_latest('raw_billing_claims', 'claim_id')}),
sums AS (
  SELECT CASE grouping(payer_type, facility_id) WHEN 0 THEN 'PAYER_SITE' WHEN 1 THEN 'PAYER'
              WHEN 2 THEN 'SITE' ELSE 'TOTAL' END AS level,
         payer_type, facility_id, count(*) AS claims,
         coalesce(sum(allowed) FILTER (allowed_amount IS NOT NULL), 0) AS allowed_total,
         coalesce(sum(paid) FILTER (paid_amount IS NOT NULL), 0) AS paid_total
  FROM claims GROUP BY CUBE (payer_type, facility_id))
SELECT *, allowed_total - paid_total AS unpaid_total FROM sums
"""

CONCURRENT_MEDICATIONS_BY_PATIENT = f"""
WITH orders AS (
  SELECT patient_id, upper(trim(medication_name, ' ')) AS medicine, start_date, end_date
  FROM {_latest('raw_medications', 'medication_id')}
  WHERE patient_id IS NOT NULL AND trim(medication_name, ' ') <> '' AND start_date IS NOT NULL
    AND (end_date IS NULL OR end_date >= start_date)),
days AS (
  SELECT a.patient_id, a.start_date AS day, count(DISTINCT b.medicine) AS n
  FROM orders a JOIN orders b ON a.patient_id = b.patient_id AND b.start_date <= a.start_date
    AND (b.end_date IS NULL OR b.end_date >= a.start_date) GROUP BY ALL)
SELECT patient_id, (SELECT count(DISTINCT medicine) FROM orders o
                    WHERE o.patient_id = d.patient_id) AS medicines,
       max(n) AS peak_medicines, first(day ORDER BY n DESC, day) AS peak_date
FROM days d GROUP BY patient_id
"""
