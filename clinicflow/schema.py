"""Column names, types and output schemas shared by every job.

An encounter file is a headered CSV with six mandatory columns; feeds may add a
free-text ``notes`` column.  Raw rows keep every value as text, exactly as the
CSV reader produced it; typing happens in one place (``cast_to_schema``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six mandatory columns of an encounter file, in file order.
MANDATORY_COLUMNS = (
    "patient_id",
    "age",
    "gender",
    "diagnosis_code",
    "diagnosis_description",
    "diagnosis_date",
)

# Every text column a delivered file may carry: the mandatory ones plus notes.
TEXT_COLUMNS = MANDATORY_COLUMNS + ("notes",)

# Raw rows of the landing area: one row per data line of a delivered file.
RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)

# Archived raw rows carry the batch date they were delivered for.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("batch_date", T.DateType())] + RAW_ROW_SCHEMA.fields
)

# Typed encounter rows, as every report reads them.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("diagnosis_code", T.StringType()),
        T.StructField("diagnosis_description", T.StringType()),
        T.StructField("diagnosis_date", T.DateType()),
    ]
)

NULL_COUNT_STRUCT = T.StructType(
    [T.StructField(c, T.LongType()) for c in MANDATORY_COLUMNS]
)

CLEANING_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("duplicate_records", T.LongType()),
        T.StructField("columns_with_null_count", NULL_COUNT_STRUCT),
    ]
)

# The published targets of the daily job and the schema each one holds.
RAW_ARCHIVE = "healthcare_raw_data"
CLEANING_REPORT = "cleaning_report"
GENDER_RATIO = "disease_gender_ratio_data"
COMMON_DISEASES = "most_common_diseases_data"
AGE_CATEGORY = "age_category_data"
SENIOR_FLAG = "senior_citizen_flag_data"
WEEKDAY_TREND = "disease_trend_over_the_week_data"

REPORT_SCHEMAS = {
    CLEANING_REPORT: CLEANING_REPORT_SCHEMA,
    GENDER_RATIO: T.StructType(
        [
            T.StructField("batch_date", T.DateType()),
            T.StructField("diagnosis_code", T.StringType()),
            T.StructField("ratio", T.DoubleType()),
        ]
    ),
    COMMON_DISEASES: T.StructType(
        [
            T.StructField("batch_date", T.DateType()),
            T.StructField("disease", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    ),
    AGE_CATEGORY: T.StructType(
        [
            T.StructField("batch_date", T.DateType()),
            T.StructField("age_group", T.StringType()),
            T.StructField("diagnosis_description", T.StringType()),
            T.StructField("diagnosis_code", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    ),
    SENIOR_FLAG: T.StructType(
        [
            T.StructField("batch_date", T.DateType()),
            T.StructField("patient_id", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("gender", T.StringType()),
            T.StructField("diagnosis_description", T.StringType()),
            T.StructField("senior_citizen_flag", T.StringType()),
        ]
    ),
}

TREND_SCHEMA = T.StructType(
    [
        T.StructField("diagnosis_description", T.StringType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

# Per-batch weekday counts, stored so the published trend is a sum, not a rescan.
TREND_COUNTS = "weekday_counts_by_batch"
TREND_COUNTS_SCHEMA = T.StructType(
    [T.StructField("batch_date", T.DateType())] + TREND_SCHEMA.fields
)

# Per-batch targets, in publishing order.
BATCH_TARGETS = (CLEANING_REPORT, GENDER_RATIO, COMMON_DISEASES, AGE_CATEGORY, SENIOR_FLAG)

# The trusted history of all deliveries, and the rows it could not use.
HISTORY = "encounter_history"
QUARANTINE = "rejected_encounters"
HISTORY_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields[:1]
    + [T.StructField("source_file", T.StringType())]
    + TYPED_SCHEMA.fields[1:]
    + [T.StructField("reject_reason", T.StringType())]
)

# Summaries per batch date that answer questions about any period.
PATIENT_SKETCHES = "patients_by_batch"
AGE_COUNTS = "ages_by_batch"

# Landing manifest: one record per file that arrived in the landing area.
LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)

# Result of every job that writes targets: rows read back per target and batch.
RUN_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
    ]
)
