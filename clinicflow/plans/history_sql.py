"""Reference SQL (DuckDB dialect) for the encounter history and the follow-up queries on it."""

from __future__ import annotations

_HISTORY = r"""
WITH files AS (
  SELECT *, regexp_extract(source_file, '^(.*/)[^/]*$', 1) AS folder,
         try_strptime(regexp_extract(source_file, 'health_data_([0-9]{8})(_resend)?\.csv$', 1), '%Y%m%d')::DATE AS batch_date
  FROM landing_files
  WHERE regexp_matches(source_file, '(^|/)health_data_[0-9]{8}(_resend)?\.csv$')
    AND list_has_all(string_split(header, ','), ['patient_id', 'age', 'gender', 'diagnosis_code',
                                                 'diagnosis_description', 'diagnosis_date'])
),
current_files AS (
  SELECT * FROM files WHERE batch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY folder, batch_date ORDER BY arrived_at DESC, file_id DESC) = 1
),
catalog AS (
  SELECT *, lower(regexp_replace(nfc_normalize(diagnosis_code), '^\s+|\s+$', '', 'g')) AS c,
         lower(regexp_replace(replace(nfc_normalize(diagnosis_description), '’', ''''), '^\s+|\s+$', '', 'g')) AS d
  FROM diagnosis_catalog
),
delivered AS (
  SELECT f.batch_date, f.source_file, upper(regexp_replace(patient_id, '^\s+|\s+$', '', 'g')) AS patient_id,
         regexp_replace(age, '^\s+|\s+$', '', 'g') AS age, gender, diagnosis_code, diagnosis_description,
         CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(diagnosis_date, '%Y-%m-%d')::DATE END AS diagnosis_date,
         lower(regexp_replace(nfc_normalize(diagnosis_code), '^\s+|\s+$', '', 'g')) AS c,
         lower(regexp_replace(replace(nfc_normalize(diagnosis_description), '’', ''''), '^\s+|\s+$', '', 'g')) AS d
  FROM encounter_rows JOIN current_files f USING (file_id)
),
looked_up AS (
  SELECT r.*, coalesce(x.diagnosis_code, y.diagnosis_code) AS found_code,
         coalesce(x.diagnosis_description, y.diagnosis_description) AS found_description,
         CASE WHEN coalesce(r.patient_id, '') = '' THEN 'patient'
              WHEN found_code IS NULL OR x.diagnosis_code <> y.diagnosis_code THEN 'diagnosis' END AS reject_reason
  FROM delivered r LEFT JOIN catalog x ON r.c = x.c LEFT JOIN catalog y ON r.d = y.d
),
history AS (
  SELECT batch_date, source_file, patient_id,
         CASE WHEN regexp_full_match(age, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN try_cast(trunc(try_cast(age AS DOUBLE)) AS INTEGER) END AS age,
         gender,
         CASE WHEN reject_reason IS NULL THEN found_code ELSE diagnosis_code END AS diagnosis_code,
         CASE WHEN reject_reason IS NULL THEN found_description ELSE diagnosis_description END AS diagnosis_description,
         diagnosis_date, reject_reason
  FROM looked_up
),
accepted AS (SELECT * FROM history WHERE reject_reason IS NULL)
"""

ENCOUNTER_HISTORY_SQL = _HISTORY + "SELECT * FROM history"

DISEASE_SURGES_SQL = _HISTORY + r""",
days AS (
  SELECT unnest(generate_series(min(batch_date) + 34, max(batch_date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS as_of FROM history
),
counts AS (
  SELECT k.diagnosis_code, k.diagnosis_description, as_of,
         count(*) FILTER (WHERE diagnosis_date BETWEEN as_of - 6 AND as_of) AS cases_7d,
         count(*) FILTER (WHERE diagnosis_date BETWEEN as_of - 34 AND as_of - 7) / 4 AS weekly_baseline
  FROM diagnosis_catalog k CROSS JOIN days LEFT JOIN accepted a ON a.diagnosis_code = k.diagnosis_code
  GROUP BY ALL
)
SELECT *, cases_7d > 1.5 * weekly_baseline AS surge FROM counts
"""

PATIENT_REGISTER_SQL = _HISTORY + r"""
SELECT patient_id, count(DISTINCT diagnosis_date) AS visits, min(diagnosis_date) AS first_visit,
       max(diagnosis_date) AS last_visit, list_sort(list(DISTINCT diagnosis_code)) AS diagnoses,
       max(age) FILTER (WHERE age BETWEEN 0 AND 120) AS age,
       CASE WHEN max(age) FILTER (WHERE age BETWEEN 0 AND 120) >= 60 THEN 'Y' ELSE 'N' END AS senior_citizen_flag
FROM accepted WHERE patient_id <> 'P0' GROUP BY patient_id
"""

RETURN_VISITS_SQL = _HISTORY + r""",
visits AS (
  SELECT DISTINCT patient_id, diagnosis_date, diagnosis_code, diagnosis_description
  FROM accepted WHERE patient_id <> 'P0' AND diagnosis_date IS NOT NULL
),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM visits w WHERE w.patient_id = v.patient_id
                    AND w.diagnosis_date BETWEEN v.diagnosis_date + 1 AND v.diagnosis_date + 30) AS came_back
  FROM visits v WHERE diagnosis_date <= (SELECT max(batch_date) FROM history) - 30
)
SELECT diagnosis_code, diagnosis_description, count(*) AS visits, count(*) FILTER (WHERE came_back) AS returned,
       count(*) FILTER (WHERE came_back) / count(*) AS return_rate
FROM judged GROUP BY ALL
"""

ILLNESS_EPISODES_SQL = _HISTORY + r""",
visits AS (
  SELECT DISTINCT patient_id, diagnosis_code, diagnosis_date
  FROM accepted WHERE patient_id <> 'P0' AND diagnosis_date IS NOT NULL
),
openings AS (
  SELECT * FROM visits v WHERE NOT EXISTS (
    SELECT 1 FROM visits w WHERE w.patient_id = v.patient_id AND w.diagnosis_code = v.diagnosis_code
      AND w.diagnosis_date BETWEEN v.diagnosis_date - 30 AND v.diagnosis_date - 1)
)
SELECT v.patient_id, v.diagnosis_code, o.diagnosis_date AS first_visit, max(v.diagnosis_date) AS last_visit, count(*) AS visits
FROM visits v ASOF JOIN openings o
  ON v.patient_id = o.patient_id AND v.diagnosis_code = o.diagnosis_code AND v.diagnosis_date >= o.diagnosis_date
GROUP BY ALL
"""

# Exact counts; the stored sketches come close to them.
PATIENTS_BY_PERIOD_SQL = _HISTORY + r""",
had AS (
  SELECT DISTINCT date_trunc('month', batch_date)::DATE AS period_start, diagnosis_code AS code, patient_id
  FROM accepted WHERE patient_id <> 'P0'
),
codes AS (SELECT DISTINCT period_start, code FROM had)
SELECT a.period_start, a.code AS code_a, b.code AS code_b,
       (SELECT count(*) FROM had x JOIN had y USING (period_start, patient_id)
        WHERE x.period_start = a.period_start AND x.code = a.code AND y.code = b.code) AS patients,
       (SELECT count(DISTINCT patient_id) FROM had x
        WHERE x.period_start = a.period_start AND x.code IN (a.code, b.code)) AS either
FROM codes a JOIN codes b ON a.period_start = b.period_start AND a.code <= b.code
"""

AGE_PROFILE_BY_PERIOD_SQL = _HISTORY + r"""
SELECT date_trunc('month', batch_date)::DATE AS period_start, diagnosis_code, count(*) AS n,
       quantile_disc(age, 0.25) AS lower_quartile, quantile_disc(age, 0.5) AS median_age, quantile_disc(age, 0.75) AS upper_quartile
FROM accepted WHERE age BETWEEN 0 AND 120 GROUP BY ALL
"""

REFERENCE_SQL = {
    "illness_episodes": ILLNESS_EPISODES_SQL,
    "encounter_history": ENCOUNTER_HISTORY_SQL,
    "disease_surges": DISEASE_SURGES_SQL,
    "patient_register": PATIENT_REGISTER_SQL,
    "return_visits": RETURN_VISITS_SQL,
}
