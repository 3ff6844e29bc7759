"""Failed, repeated and interrupted runs leave earlier results right."""

import datetime as dt

import pytest

from clinicflow.functions.parsing import INTEGER_PATTERN
from clinicflow.operators import quality, reports
from clinicflow.schema import COMMON_DISEASES, REPORT_SCHEMAS
from clinicflow.sinks.csv_files import write_batches_csv
from landing_builder import EDGE_ROWS

DAY = {"name": "health_data_20230801.csv", "rows": EDGE_ROWS}


def _diseases(pipeline):
    return {(r["disease"], r["count"]) for r in pipeline.targets.read(COMMON_DISEASES, REPORT_SCHEMAS[COMMON_DISEASES]).collect()}


def test_gender_pivot_counts_exact_values_only(spark):
    day = dt.date(2023, 8, 1)
    rows = [(day, "A1", g) for g in ("M", "M", "F", "m", "Male", None)] + [(day, "B2", "F")]
    got = reports.gender_pivot(spark.createDataFrame(rows, "batch_date date, diagnosis_code string, gender string"))
    assert {tuple(r)[1:] for r in got.collect()} == {("A1", 2, 1), ("B2", None, 1)}


def test_required_columns_are_matched_exactly(spark):
    header = "patient_id,Age, gender,diagnosis_code,diagnosis_description"
    files = spark.createDataFrame([(1, dt.date(2023, 8, 1), header)], "file_id long, batch_date date, header string")
    got = {r["column_name"]: r["present"] for r in quality.required_column_checks(files).collect()}
    assert {name for name, present in got.items() if not present} == {"age", "gender", "diagnosis_date"}


def test_line_break_makes_a_number_text(spark):
    got = spark.createDataFrame([("41",), ("41\n",)], "v string").selectExpr(f"v rlike r'{INTEGER_PATTERN}' AS whole")
    assert [r["whole"] for r in got.collect()] == [True, False]


def test_csv_export_writes_few_files(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 16).selectExpr("date_add(date'2024-01-01', int(id % 3)) AS batch_date", "id")
    write_batches_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("batch_date=*/part-*.csv"))) == 3
