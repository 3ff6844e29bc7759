"""Answers for any period from summaries stored per batch date, without the history.

Two summaries are kept.  Both can be merged over any batch dates:

* who had a disease: a theta sketch of the patient ids per batch date and diagnosis.
  Sketches can be united over dates and intersected between diseases, so a patient
  seen on several dates counts once;
* how old they were: the number of rows per batch date, diagnosis and age.  There are
  at most 121 ages, so these counts are as small as a sketch, and exact.

A batch that is ingested again replaces its summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinicflow.operators.history import HIGHEST_AGE, LOWEST_AGE, accepted_rows, registered_patients

# Base-2 logarithm of a sketch's entries.  The standard error of a count is below 0.8 %
# of the patients that either disease has.
SKETCH_LOG_ENTRIES = 14

QUARTILES = {"lower_quartile": 0.25, "median_age": 0.5, "upper_quartile": 0.75}

SKETCH_SCHEMA = "batch_date date, diagnosis_code string, patients binary"
AGE_SCHEMA = "batch_date date, diagnosis_code string, age int, n bigint"


def calendar_month(batch_date: Column | str = "batch_date") -> Column:
    """The first day of the batch date's month: the default way to form periods."""
    return F.trunc(batch_date, "month")


def patient_sketches(history: DataFrame) -> DataFrame:
    """Per batch date and diagnosis, a sketch of the registered patients with such rows."""
    return (
        registered_patients(history)
        .groupBy("batch_date", "diagnosis_code")
        .agg(F.theta_sketch_agg("patient_id", SKETCH_LOG_ENTRIES).alias("patients"))
    )


def age_counts(history: DataFrame) -> DataFrame:
    """Per batch date, diagnosis and plausible age, the number of accepted rows."""
    rows = accepted_rows(history).where(F.col("age").between(LOWEST_AGE, HIGHEST_AGE))
    return rows.groupBy("batch_date", "diagnosis_code", "age").agg(F.count(F.lit(1)).alias("n"))


def patients_by_period(sketches: DataFrame, period: Column | None = None) -> DataFrame:
    """Patients per period who have both of two diseases; equal codes give a disease's own.

    ``period`` names each batch date's period (default: its calendar month).  Dates are
    selected by filtering the sketches beforehand.  The join pairs one row per period and
    disease of the catalog, never patients.
    """
    start = calendar_month() if period is None else period
    merged = sketches.groupBy(start.alias("period_start"), "diagnosis_code").agg(
        F.theta_union_agg("patients", SKETCH_LOG_ENTRIES).alias("patients")
    )
    first = merged.select("period_start", F.col("diagnosis_code").alias("code_a"), F.col("patients").alias("a"))
    second = merged.select("period_start", F.col("diagnosis_code").alias("code_b"), F.col("patients").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return first.join(second, "period_start").where("code_a <= code_b").select("period_start", "code_a", "code_b", both.alias("patients"))


def age_profile_by_period(counts: DataFrame, period: Column | None = None) -> DataFrame:
    """Per period and disease: the number of rows and the quartiles of their ages.

    A quartile is the smallest age that at least this share of the rows does not exceed.
    """
    start = calendar_month() if period is None else period
    group = ["period_start", "diagnosis_code"]
    merged = counts.groupBy(start.alias("period_start"), "diagnosis_code", "age").agg(F.sum("n").alias("n"))
    ages = Window.partitionBy(*group)
    ranked = merged.withColumns({"below": F.sum("n").over(ages.orderBy("age")), "total": F.sum("n").over(ages)})
    quartiles = [F.min(F.when(F.col("below") >= F.col("total") * share, F.col("age"))).alias(name) for name, share in QUARTILES.items()]
    return ranked.groupBy(*group).agg(F.sum("n").alias("n"), *quartiles)
