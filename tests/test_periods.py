"""Summaries per batch date that answer for any period, against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import history, periods
from compare import diff

ROWS = "batch_date date, patient_id string, age int, diagnosis_code string, diagnosis_date date, reject_reason string"


def test_large_groups_stay_within_the_stated_error(spark):
    ids = spark.range(120_000)
    rows = ids.select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("batch_date"),
        F.concat(F.lit("P"), (F.col("id") % 80_000 + 1).cast("string")).alias("patient_id"),
        F.when(F.col("id") < 80_000, "A").otherwise("B").alias("diagnosis_code"),
        F.lit(None).cast("string").alias("reject_reason"),
    )
    found = periods.patients_by_period(periods.patient_sketches(rows), F.lit("all"))
    counts = {(r["code_a"], r["code_b"]): r["patients"] for r in found.collect()}
    for pair, patients in {("A", "A"): 80_000, ("A", "B"): 40_000, ("B", "B"): 40_000}.items():
        assert abs(counts[pair] - patients) <= 0.05 * 80_000


def test_episodes_end_after_the_gap_of_their_disease(spark):
    # Made-up patient with visits on these days of a year.
    days = [1, 31, 31, 62, 70, 100]
    visits = [(dt.date(2024, 1, 1) + dt.timedelta(day)) for day in days]
    rows = [(day, "P1", 40, code, day, None) for code in ("A", "B") for day in visits] + [(visits[0], "P0", 1, "A", visits[0], None)]
    found = history.illness_episodes(spark.createDataFrame(rows, ROWS), {"B": 7}).collect()
    start = dt.date(2024, 1, 1)
    spans = {(r["diagnosis_code"], (r["first_visit"] - start).days, (r["last_visit"] - start).days, r["visits"]) for r in found}
    assert spans == {("A", 1, 31, 2), ("A", 62, 100, 3), ("B", 1, 1, 1), ("B", 31, 31, 1), ("B", 62, 62, 1), ("B", 70, 70, 1), ("B", 100, 100, 1)}
