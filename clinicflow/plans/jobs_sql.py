"""Reference SQL for the jobs in :mod:`clinicflow.plans.jobs` whose result SQL can state.

Same dialect and views as :mod:`clinicflow.plans.queries_sql`.  The archive
and the CSV export read back every day-file row; the backfill and the
publishing job report, per target and batch date, how many rows the target
holds for that batch.
"""

from __future__ import annotations

from clinicflow.plans.queries_sql import AGE_GROUP_CASE, with_base

ARCHIVE_RAW_ROWS_SQL = with_base(
    """
SELECT batch_date, source_file, patient_id, age, gender, diagnosis_code,
       diagnosis_description, diagnosis_date, notes
FROM day_rows
"""
)

EXPORT_DAILY_CSV_SQL = ARCHIVE_RAW_ROWS_SQL

# Per batch: valid when every day file names every mandatory column.
_PER_TARGET = f"""
, valid AS (
  SELECT batch_date FROM day_files WHERE batch_date IS NOT NULL GROUP BY batch_date
  HAVING bool_and(list_has_all(string_split(header, ','),
         ['patient_id', 'age', 'gender', 'diagnosis_code', 'diagnosis_description', 'diagnosis_date']))
),
vclean AS (SELECT * FROM clean WHERE batch_date IN (SELECT batch_date FROM valid)),
counts AS (
  SELECT 'cleaning_report' AS output, batch_date, 1 AS n FROM batches
  UNION ALL
  SELECT 'disease_gender_ratio_data', batch_date, count(*) FROM
    (SELECT DISTINCT batch_date, diagnosis_code FROM vclean) GROUP BY batch_date
  UNION ALL
  SELECT 'most_common_diseases_data', batch_date, count(*) FROM
    (SELECT DISTINCT batch_date, diagnosis_description FROM vclean) GROUP BY batch_date
  UNION ALL
  SELECT 'age_category_data', batch_date, count(*) FROM
    (SELECT DISTINCT batch_date, {AGE_GROUP_CASE} AS g, diagnosis_description, diagnosis_code FROM vclean)
    GROUP BY batch_date
  UNION ALL
  SELECT 'senior_citizen_flag_data', batch_date, count(*) FROM vclean GROUP BY batch_date
  UNION ALL
  SELECT 'healthcare_raw_data', batch_date, count(*) FROM day_rows GROUP BY batch_date
),
targets AS (
  SELECT unnest(['healthcare_raw_data', 'cleaning_report', 'disease_gender_ratio_data',
                 'most_common_diseases_data', 'age_category_data',
                 'senior_citizen_flag_data']) AS output
),
trend AS (
  SELECT 'disease_trend_over_the_week_data' AS output, NULL::DATE AS batch_date,
         count(*)::BIGINT AS row_count
  FROM (SELECT DISTINCT diagnosis_description, dayofweek(diagnosis_date) FROM typed)
)
"""

BACKFILL_ALL_DAYS_SQL = with_base(
    _PER_TARGET
    + """
SELECT t.output, b.batch_date, coalesce(c.n, 0)::BIGINT AS row_count
FROM targets t CROSS JOIN batches b
LEFT JOIN counts c ON c.output = t.output AND c.batch_date = b.batch_date
UNION ALL
SELECT * FROM trend
"""
)

PUBLISH_REPORTS_SQL = with_base(
    _PER_TARGET
    + """
SELECT t.output, b.batch_date, coalesce(c.n, 0)::BIGINT AS row_count
FROM targets t CROSS JOIN batches b
LEFT JOIN counts c ON c.output = t.output AND c.batch_date = b.batch_date
WHERE t.output <> 'healthcare_raw_data'
UNION ALL
SELECT * FROM trend
"""
)


def _scoped(scope_sql: str) -> str:
    """Per-target counts for a set of batch dates processed into empty targets.

    Only those batches are archived, so the trend covers their rows alone.
    """
    return with_base(
        _PER_TARGET
        + f"""
, scope AS ({scope_sql}),
scoped_trend AS (
  SELECT 'disease_trend_over_the_week_data' AS output, NULL::DATE AS batch_date,
         count(*)::BIGINT AS row_count
  FROM (SELECT DISTINCT diagnosis_description, dayofweek(diagnosis_date) FROM typed
        WHERE batch_date IN (SELECT batch_date FROM scope))
)
SELECT t.output, s.batch_date, coalesce(c.n, 0)::BIGINT AS row_count
FROM targets t CROSS JOIN scope s
LEFT JOIN counts c ON c.output = t.output AND c.batch_date = s.batch_date
UNION ALL
SELECT * FROM scoped_trend
"""
    )


# The next batch date to process, from the progress record.
_MARKER_DATE = "(SELECT strptime(file_date, '%Y%m%d')::DATE FROM ingest_marker)"

DAILY_ENCOUNTER_RUN_SQL = _scoped(f"SELECT batch_date FROM batches WHERE batch_date = {_MARKER_DATE}")

REPROCESS_BATCH_SQL = DAILY_ENCOUNTER_RUN_SQL

RESUME_FROM_MARKER_SQL = _scoped(f"SELECT batch_date FROM batches WHERE batch_date >= {_MARKER_DATE}")

REFERENCE_SQL = {
}
