"""Reference SQL for the queries in :mod:`clinicflow.plans.queries`.

Plain SQL (DuckDB dialect) over the tables ``landing_files``,
``encounter_rows`` and ``ingest_marker`` registered as views.  It states what
each query returns in the most direct way, row for row, so the tests can check
the Spark plans against it on small data.  Weekdays are shifted so Sunday is 1,
and ratios use integer arithmetic for exact half-up rounding.
"""

from __future__ import annotations

# Day files and their batch dates; typed, kept and cleaned rows per batch.
_BASE = r"""
day_files AS (
  SELECT file_id, source_file, header,
         try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                      '^health_data_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS batch_date
  FROM landing_files
  WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), 'health_data_[0-9]{8}\.csv')
),
batches AS (SELECT DISTINCT batch_date FROM day_files WHERE batch_date IS NOT NULL),
day_rows AS (
  SELECT f.batch_date, f.source_file, r.patient_id, r.age, r.gender, r.diagnosis_code,
         r.diagnosis_description, r.diagnosis_date, r.notes
  FROM encounter_rows r JOIN day_files f ON r.file_id = f.file_id
  WHERE f.batch_date IS NOT NULL
),
typed AS (
  SELECT batch_date, patient_id,
         CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN try_cast(trunc(try_cast(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
         END AS age,
         gender, diagnosis_code, diagnosis_description,
         CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(diagnosis_date, '%Y-%m-%d')::DATE END AS diagnosis_date
  FROM day_rows
),
kept AS (SELECT * FROM typed WHERE patient_id IS NOT NULL),
stats AS (
  SELECT batch_date,
         quantile_cont(age, 0.5)::DOUBLE AS median_age,
         CAST(trunc(quantile_cont(age, 0.5)) AS INTEGER) AS fill_age,
         count(*) FILTER (WHERE age IS NULL) AS age_nulls,
         max(diagnosis_date) AS latest_date,
         count(*) FILTER (WHERE diagnosis_date IS NULL) AS date_nulls
  FROM kept GROUP BY batch_date
),
clean AS (
  SELECT k.batch_date, k.patient_id, coalesce(k.age, s.fill_age) AS age, k.gender,
         k.diagnosis_code, k.diagnosis_description,
         coalesce(k.diagnosis_date, s.latest_date) AS diagnosis_date
  FROM kept k LEFT JOIN stats s ON k.batch_date = s.batch_date
)
"""


def with_base(body: str) -> str:
    """The shared CTEs, then ``body`` (which may start with more CTEs: ', x AS (...)')."""
    return "WITH " + _BASE.strip() + "\n" + body.strip() + "\n"


CAST_TO_SCHEMA_SQL = with_base("SELECT * FROM typed")

DROP_MISSING_IDS_SQL = with_base("SELECT * FROM kept")

CLEAN_ENCOUNTERS_SQL = with_base("SELECT * FROM clean")

CHECK_REQUIRED_COLUMNS_SQL = with_base(
    """
SELECT file_id, batch_date, column_name,
       list_contains(string_split(header, ','), column_name) AS present
FROM (SELECT file_id, batch_date, header,
             unnest(['patient_id', 'age', 'gender', 'diagnosis_code',
                     'diagnosis_description', 'diagnosis_date']) AS column_name
      FROM day_files WHERE batch_date IS NOT NULL)
"""
)

COUNT_DUPLICATE_GROUPS_SQL = with_base(
    """
SELECT b.batch_date, coalesce(d.n, 0)::BIGINT AS duplicate_records
FROM batches b LEFT JOIN (
  SELECT batch_date, count(*) FILTER (WHERE copies >= 3) AS n
  FROM (SELECT batch_date, patient_id, age, gender, diagnosis_code, diagnosis_description,
               diagnosis_date, count(*) AS copies
        FROM typed GROUP BY ALL)
  GROUP BY batch_date) d ON b.batch_date = d.batch_date
"""
)

PROFILE_NULLS_SQL = with_base(
    """
SELECT b.batch_date,
       coalesce(p.patient_id, 0)::BIGINT AS patient_id, coalesce(p.age, 0)::BIGINT AS age,
       coalesce(p.gender, 0)::BIGINT AS gender, coalesce(p.diagnosis_code, 0)::BIGINT AS diagnosis_code,
       coalesce(p.diagnosis_description, 0)::BIGINT AS diagnosis_description,
       coalesce(p.diagnosis_date, 0)::BIGINT AS diagnosis_date
FROM batches b LEFT JOIN (
  SELECT batch_date,
         count(*) FILTER (WHERE patient_id IS NULL) AS patient_id,
         count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE diagnosis_code IS NULL) AS diagnosis_code,
         count(*) FILTER (WHERE diagnosis_description IS NULL) AS diagnosis_description,
         count(*) FILTER (WHERE diagnosis_date IS NULL) AS diagnosis_date
  FROM typed GROUP BY batch_date) p ON b.batch_date = p.batch_date
"""
)

IMPUTE_MEDIAN_AGE_SQL = with_base(
    """
SELECT b.batch_date, s.median_age, s.fill_age,
       (CASE WHEN s.median_age IS NULL THEN 0 ELSE s.age_nulls END)::BIGINT AS filled_rows
FROM batches b LEFT JOIN stats s ON b.batch_date = s.batch_date
"""
)

IMPUTE_LATEST_DATE_SQL = with_base(
    """
SELECT b.batch_date, s.latest_date,
       (CASE WHEN s.latest_date IS NULL THEN 0 ELSE s.date_nulls END)::BIGINT AS filled_rows
FROM batches b LEFT JOIN stats s ON b.batch_date = s.batch_date
"""
)

CLEANING_REPORT_SQL = with_base(
    """
, missing AS (
  SELECT batch_date,
         list_filter([
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'patient_id')) THEN 'patient_id' END,
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'age')) THEN 'age' END,
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'gender')) THEN 'gender' END,
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'diagnosis_code')) THEN 'diagnosis_code' END,
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'diagnosis_description')) THEN 'diagnosis_description' END,
           CASE WHEN bool_or(NOT list_contains(string_split(header, ','), 'diagnosis_date')) THEN 'diagnosis_date' END
         ], lambda x: x IS NOT NULL) AS missing_columns
  FROM day_files WHERE batch_date IS NOT NULL GROUP BY batch_date
),
dups AS (
  SELECT batch_date, count(*) FILTER (WHERE copies >= 3) AS n
  FROM (SELECT batch_date, patient_id, age, gender, diagnosis_code, diagnosis_description,
               diagnosis_date, count(*) AS copies
        FROM typed GROUP BY ALL)
  GROUP BY batch_date
),
nulls AS (
  SELECT batch_date,
         count(*) FILTER (WHERE patient_id IS NULL) AS patient_id,
         count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE diagnosis_code IS NULL) AS diagnosis_code,
         count(*) FILTER (WHERE diagnosis_description IS NULL) AS diagnosis_description,
         count(*) FILTER (WHERE diagnosis_date IS NULL) AS diagnosis_date
  FROM typed GROUP BY batch_date
)
SELECT m.batch_date, m.missing_columns,
       coalesce(d.n, 0)::BIGINT AS duplicate_records,
       {'patient_id': coalesce(n.patient_id, 0)::BIGINT,
        'age': coalesce(n.age, 0)::BIGINT,
        'gender': coalesce(n.gender, 0)::BIGINT,
        'diagnosis_code': coalesce(n.diagnosis_code, 0)::BIGINT,
        'diagnosis_description': coalesce(n.diagnosis_description, 0)::BIGINT,
        'diagnosis_date': coalesce(n.diagnosis_date, 0)::BIGINT} AS columns_with_null_count
FROM missing m
LEFT JOIN dups d ON m.batch_date = d.batch_date
LEFT JOIN nulls n ON m.batch_date = n.batch_date
"""
)

GENDER_PIVOT_SQL = with_base(
    """
SELECT batch_date, diagnosis_code,
       nullif(count(*) FILTER (WHERE gender = 'M'), 0)::BIGINT AS "M",
       nullif(count(*) FILTER (WHERE gender = 'F'), 0)::BIGINT AS "F"
FROM clean GROUP BY batch_date, diagnosis_code
"""
)

DISEASE_GENDER_RATIO_SQL = with_base(
    """
SELECT batch_date, diagnosis_code,
       ((200 * m + f) // (2 * f)) / 100::DOUBLE AS ratio
FROM (SELECT batch_date, diagnosis_code,
             nullif(count(*) FILTER (WHERE gender = 'M'), 0) AS m,
             nullif(count(*) FILTER (WHERE gender = 'F'), 0) AS f
      FROM clean GROUP BY batch_date, diagnosis_code)
"""
)

DISEASE_FREQUENCY_SQL = with_base(
    """
SELECT batch_date, diagnosis_description AS disease, count(*)::BIGINT AS count
FROM clean GROUP BY batch_date, diagnosis_description
ORDER BY count DESC, disease ASC NULLS LAST, batch_date
"""
)

TOP_DISEASES_SQL = with_base(
    """
SELECT batch_date, rank, disease, count FROM (
  SELECT batch_date, disease, count,
         CAST(row_number() OVER (PARTITION BY batch_date
                                 ORDER BY count DESC, disease ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT batch_date, diagnosis_description AS disease, count(*)::BIGINT AS count
        FROM clean GROUP BY batch_date, diagnosis_description))
WHERE rank <= 3
ORDER BY batch_date, rank
"""
)

AGE_GROUP_CASE = """
CASE WHEN age BETWEEN 30 AND 40 THEN '30-40'
     WHEN age BETWEEN 41 AND 50 THEN '41-50'
     WHEN age BETWEEN 51 AND 60 THEN '51-60'
     WHEN age BETWEEN 61 AND 70 THEN '61-70'
     WHEN age >= 71 THEN '70+'
     ELSE 'minors' END
"""

AGE_BANDS_SQL = with_base(f"SELECT *, {AGE_GROUP_CASE} AS age_group FROM clean")

AGE_BAND_COUNTS_SQL = with_base(
    f"""
SELECT batch_date, age_group, diagnosis_description, diagnosis_code, count(*)::BIGINT AS count
FROM (SELECT *, {AGE_GROUP_CASE} AS age_group FROM clean)
GROUP BY batch_date, age_group, diagnosis_description, diagnosis_code
ORDER BY age_group, count DESC, diagnosis_description ASC NULLS LAST,
         diagnosis_code ASC NULLS LAST, batch_date
"""
)

SENIOR_FLAG_SQL = with_base(
    """
SELECT batch_date, patient_id, age, gender, diagnosis_description,
       CASE WHEN age >= 60 THEN 'Y' ELSE 'N' END AS senior_citizen_flag
FROM clean
ORDER BY age DESC NULLS LAST, batch_date, patient_id NULLS LAST, gender NULLS LAST,
         diagnosis_description NULLS LAST
"""
)

_HISTORY = r"""
WITH history AS (
  SELECT r.*, l.source_file,
         try_strptime(regexp_extract(regexp_extract(l.source_file, '[^/]*$'),
                      '^health_data_([0-9]{8})', 1), '%Y%m%d')::DATE AS batch_date
  FROM encounter_rows r JOIN landing_files l ON r.file_id = l.file_id
  WHERE l.source_file LIKE '%csv'
)
"""

READ_HISTORY_FILES_SQL = (
    _HISTORY
    + """
SELECT source_file, batch_date, patient_id, age, gender, diagnosis_code,
       diagnosis_description, diagnosis_date, notes
FROM history
"""
)

WEEKDAY_TREND_SQL = (
    _HISTORY
    + r"""
SELECT diagnosis_description, CAST(dayofweek(d) + 1 AS INTEGER) AS dayofweek, count(*)::BIGINT AS count
FROM (SELECT diagnosis_description,
             CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(diagnosis_date, '%Y-%m-%d')::DATE END AS d
      FROM history)
GROUP BY ALL
ORDER BY count DESC, dayofweek ASC NULLS LAST, diagnosis_description ASC NULLS LAST
"""
)

READ_DAILY_FILE_SQL = with_base(
    """
SELECT r.source_file, r.patient_id, r.age, r.gender, r.diagnosis_code,
       r.diagnosis_description, r.diagnosis_date, r.notes
FROM day_rows r, ingest_marker m
WHERE r.batch_date = strptime(m.file_date, '%Y%m%d')::DATE
  AND starts_with(r.source_file, m.file_path)
"""
)

INFER_COLUMN_TYPES_SQL = with_base(
    r"""
, names AS (
  SELECT DISTINCT batch_date, unnest(string_split(header, ',')) AS column_name
  FROM day_files WHERE batch_date IS NOT NULL
),
vals AS (
  SELECT batch_date,
         unnest(['patient_id', 'age', 'gender', 'diagnosis_code', 'diagnosis_description',
                 'diagnosis_date', 'notes']) AS column_name,
         unnest([patient_id, age, gender, diagnosis_code, diagnosis_description,
                 diagnosis_date, notes]) AS v
  FROM day_rows
),
types AS (
  SELECT batch_date, column_name,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN count(*) FILTER (WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[+-]?[0-9]+')
              AND try_cast(v AS INTEGER) IS NOT NULL)) = 0 THEN 'int'
         WHEN count(*) FILTER (WHERE v IS NOT NULL AND NOT (regexp_full_match(v, '[+-]?[0-9]+')
              AND try_cast(v AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
         WHEN count(*) FILTER (WHERE v IS NOT NULL AND NOT
              regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
         WHEN count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(
              regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_strptime(v, '%Y-%m-%d') IS NOT NULL, false)) = 0 THEN 'date'
         ELSE 'string' END AS inferred_type
  FROM vals GROUP BY batch_date, column_name
)
SELECT n.batch_date, n.column_name, coalesce(t.inferred_type, 'string') AS inferred_type
FROM names n LEFT JOIN types t ON n.batch_date = t.batch_date AND n.column_name = t.column_name
"""
)

FEED_QUALITY_BY_FILE_SQL = r"""
WITH files AS (
  SELECT file_id, source_file, arrived_at, header, regexp_extract(source_file, '[^/]*$') AS name
  FROM landing_files
),
typed AS (
  SELECT file_id, patient_id,
         CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN try_cast(trunc(try_cast(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
         END AS age,
         gender, diagnosis_code, diagnosis_description,
         CASE WHEN regexp_full_match(diagnosis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(diagnosis_date, '%Y-%m-%d')::DATE END AS diagnosis_date
  FROM encounter_rows
),
per_file AS (
  SELECT file_id, count(*) AS row_count,
         count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_id,
         count(*) FILTER (WHERE age IS NULL) AS null_age,
         count(*) FILTER (WHERE gender IS NULL) AS null_gender,
         count(*) FILTER (WHERE diagnosis_code IS NULL) AS null_diagnosis_code,
         count(*) FILTER (WHERE diagnosis_description IS NULL) AS null_diagnosis_description,
         count(*) FILTER (WHERE diagnosis_date IS NULL) AS null_diagnosis_date
  FROM typed GROUP BY file_id
)
SELECT f.file_id, f.source_file,
       CASE WHEN regexp_full_match(name, 'health_data_[0-9]{8}\.csv') THEN 'day'
            WHEN regexp_full_match(name, 'health_data_[0-9]{8}_resend\.csv') THEN 'resend'
            WHEN regexp_full_match(name, 'health_data_[0-9]{8}\.csv\.part') THEN 'partial'
            ELSE 'other' END AS file_kind,
       try_strptime(regexp_extract(name, '^health_data_([0-9]{8})', 1), '%Y%m%d')::DATE AS batch_date,
       f.arrived_at,
       CAST(date_diff('day', try_strptime(regexp_extract(name, '^health_data_([0-9]{8})', 1), '%Y%m%d')::DATE,
                      CAST(timezone('UTC', f.arrived_at) AS DATE)) AS INTEGER) AS arrival_lag_days,
       list_filter(['patient_id', 'age', 'gender', 'diagnosis_code', 'diagnosis_description', 'diagnosis_date'],
                   lambda c: NOT list_contains(string_split(f.header, ','), c)) AS missing_columns,
       coalesce(p.row_count, 0)::BIGINT AS row_count,
       coalesce(p.null_patient_id, 0)::BIGINT AS null_patient_id,
       coalesce(p.null_age, 0)::BIGINT AS null_age,
       coalesce(p.null_gender, 0)::BIGINT AS null_gender,
       coalesce(p.null_diagnosis_code, 0)::BIGINT AS null_diagnosis_code,
       coalesce(p.null_diagnosis_description, 0)::BIGINT AS null_diagnosis_description,
       coalesce(p.null_diagnosis_date, 0)::BIGINT AS null_diagnosis_date
FROM files f LEFT JOIN per_file p ON f.file_id = p.file_id
"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
REFERENCE_SQL = {
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "cast_to_schema": CAST_TO_SCHEMA_SQL,
    "count_duplicate_groups": COUNT_DUPLICATE_GROUPS_SQL,
    "profile_nulls": PROFILE_NULLS_SQL,
    "drop_missing_ids": DROP_MISSING_IDS_SQL,
    "impute_median_age": IMPUTE_MEDIAN_AGE_SQL,
    "impute_latest_date": IMPUTE_LATEST_DATE_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "clean_encounters": CLEAN_ENCOUNTERS_SQL,
    "gender_pivot": GENDER_PIVOT_SQL,
    "disease_gender_ratio": DISEASE_GENDER_RATIO_SQL,
    "disease_frequency": DISEASE_FREQUENCY_SQL,
    "top_diseases": TOP_DISEASES_SQL,
    "age_bands": AGE_BANDS_SQL,
    "age_band_counts": AGE_BAND_COUNTS_SQL,
    "senior_flag": SENIOR_FLAG_SQL,
    "weekday_trend": WEEKDAY_TREND_SQL,
    "read_daily_file": READ_DAILY_FILE_SQL,
    "read_history_files": READ_HISTORY_FILES_SQL,
    "infer_column_types": INFER_COLUMN_TYPES_SQL,
    "feed_quality_by_file": FEED_QUALITY_BY_FILE_SQL,
}

LATE_DELIVERIES_SQL = r"""
WITH deliveries AS (
  SELECT file_id, source_file, arrived_at,
         regexp_extract(source_file, '/health_data_([0-9]{8})(_resend)?\.csv$', 1) AS digits,
         source_file LIKE '%\_resend.csv' ESCAPE '\' AS is_redelivery
  FROM landing_files),
published AS (SELECT * FROM batch_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL),
firsts AS (SELECT batch_date, min(finished_at) AS first_published_at FROM published GROUP BY 1)
SELECT file_id, source_file, batch_date, is_redelivery, arrived_at, first_published_at,
       datesub('second', first_published_at, arrived_at) AS delay_seconds,
       (SELECT min(finished_at) FROM published p
        WHERE p.batch_date = f.batch_date AND p.started_at >= d.arrived_at) AS recomputed_at
FROM deliveries d JOIN firsts f ON d.digits <> '' AND strftime(f.batch_date, '%Y%m%d') = d.digits
WHERE arrived_at > first_published_at
"""
REFERENCE_SQL["late_deliveries"] = LATE_DELIVERIES_SQL
