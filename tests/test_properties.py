"""Properties: results do not depend on partitioning or on how batches are grouped."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from clinicflow.operators import quality, reports
from clinicflow.plans.queries import LandingArea
from clinicflow.sinks.targets import with_document_ids
from compare import spark_rows


def test_cleaning_ignores_partitioning(spark, odd):
    typed = LandingArea(spark, odd).typed
    a = quality.clean_encounters(typed)
    b = quality.clean_encounters(typed.repartition(13, "patient_id"))
    assert Counter(spark_rows(a)) == Counter(spark_rows(b))


def test_batches_together_equal_batches_alone(spark, odd):
    typed = LandingArea(spark, odd).typed
    dates = sorted(r["batch_date"] for r in typed.select("batch_date").distinct().limit(3).collect())
    together = reports.disease_gender_ratio(quality.clean_encounters(typed.where(F.col("batch_date").isin(dates))))
    for d in dates:
        alone = reports.disease_gender_ratio(quality.clean_encounters(typed.where(F.col("batch_date") == d)))
        assert Counter(spark_rows(alone)) == Counter(spark_rows(together.where(F.col("batch_date") == d)))


def test_single_day_frame_goes_through_as_a_batch(spark):
    # Made-up rows of one day's file, without a batch column.
    day = spark.createDataFrame(
        [("P1", "40", "M", "D1", "X", "2023-08-01"), ("P2", None, "F", "D1", "X", "2023-08-01"),
         ("P3", "50", "F", "D1", "X", None)],
        "patient_id string, age string, gender string, diagnosis_code string, diagnosis_description string, diagnosis_date string",
    )
    typed = quality.cast_to_schema(quality.as_batch(day, dt.date(2023, 8, 1)))
    clean = {r["patient_id"]: (r["age"], r["diagnosis_date"]) for r in quality.clean_encounters(typed).collect()}
    assert clean == {"P1": (40, dt.date(2023, 8, 1)), "P2": (45, dt.date(2023, 8, 1)), "P3": (50, dt.date(2023, 8, 1))}


def test_document_ids_are_stable_and_tell_copies_apart(spark):
    rows = [("a", 1), ("a", 1), ("a", 1), ("b", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    ids = sorted(r["_id"] for r in with_document_ids(df).collect())
    again = sorted(r["_id"] for r in with_document_ids(df.repartition(3)).collect())
    assert ids == again and len(set(ids)) == 4
    keyed = with_document_ids(df.dropDuplicates(), key=["k"]).collect()
    assert len({r["_id"] for r in keyed}) == 2
