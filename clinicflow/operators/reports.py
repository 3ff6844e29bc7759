"""The analytic reports over cleaned (or, for the trend, raw) encounter rows.

Counts are of rows, not distinct patients.  Every grouped report is one hash
aggregation with map-side partial aggregation, so skewed codes or descriptions
are collapsed before the shuffle.  Reports are keyed by ``batch_date`` and
never mix batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.labels import DEFAULT_AGE_BANDS, OTHER_BAND, SENIOR_AGE, age_band, ratio_half_up, senior_flag

# Gender values that get a pivot column, matched exactly.
PIVOT_GENDERS = ("M", "F")


def _number_of_rows(clean: DataFrame) -> Column:
    """The rows that each row of ``clean`` stands for: its count, or one."""
    return F.col("rows") if "rows" in clean.columns else F.lit(1)


def gender_pivot(clean: DataFrame, genders: Sequence[str] = PIVOT_GENDERS) -> DataFrame:
    """Rows per batch and diagnosis code, one count column per listed gender.

    The values are fixed, so this is one aggregation of conditional counts (no
    pass to discover pivot values).  A zero count is null, as in a pivot.
    """
    number = _number_of_rows(clean)
    counts = [F.sum(F.when(F.col("gender") == F.lit(g), number)).cast("bigint").alias(g) for g in genders]
    return clean.groupBy("batch_date", "diagnosis_code").agg(*counts)


def disease_gender_ratio(clean: DataFrame) -> DataFrame:
    """Male-to-female ratio per batch and code, rounded half up to 2 places."""
    return gender_pivot(clean).select("batch_date", "diagnosis_code", ratio_half_up("M", "F").alias("ratio"))


def disease_frequency(clean: DataFrame) -> DataFrame:
    """Rows per batch and description (as ``disease``), most frequent first."""
    return (
        clean.groupBy("batch_date", F.col("diagnosis_description").alias("disease"))
        .agg(F.sum(_number_of_rows(clean)).cast("bigint").alias("count"))
    )


def order_disease_frequency(freq: DataFrame) -> DataFrame:
    return freq.orderBy(F.desc("count"), F.asc_nulls_last("disease"), "batch_date")


def top_diseases(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k most common descriptions per batch; ties go to the smaller name.

    The rank filter on a window lets Spark apply a per-partition group limit
    before the shuffle, so only k candidates per batch and task move.
    """
    w = Window.partitionBy("batch_date").orderBy(F.desc("count"), F.asc_nulls_last("disease"))
    ranked = disease_frequency(clean).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("batch_date", "rank", "disease", "count")


def age_bands(
    clean: DataFrame,
    bands: Sequence[tuple[str, int, int | None]] = DEFAULT_AGE_BANDS,
    other: str = OTHER_BAND,
) -> DataFrame:
    """Every cleaned row with its ``age_group`` label."""
    return clean.withColumn("age_group", age_band("age", bands, other))


def age_band_counts(
    clean: DataFrame,
    bands: Sequence[tuple[str, int, int | None]] = DEFAULT_AGE_BANDS,
    other: str = OTHER_BAND,
) -> DataFrame:
    """Rows per batch, age band, description and code."""
    return (
        age_bands(clean, bands, other)
        .groupBy("batch_date", "age_group", "diagnosis_description", "diagnosis_code")
        .agg(F.sum(_number_of_rows(clean)).cast("bigint").alias("count"))
    )


def order_age_band_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(
        "age_group",
        F.desc("count"),
        F.asc_nulls_last("diagnosis_description"),
        F.asc_nulls_last("diagnosis_code"),
        "batch_date",
    )


def senior_flag_rows(clean: DataFrame, threshold: int = SENIOR_AGE) -> DataFrame:
    """Every cleaned row flagged 'Y' (age >= threshold) or 'N'; not a filter."""
    return clean.select(
        "batch_date",
        "patient_id",
        "age",
        "gender",
        "diagnosis_description",
        senior_flag("age", threshold).alias("senior_citizen_flag"),
    )


def order_senior_flag(flags: DataFrame) -> DataFrame:
    """Oldest first, then every other column ascending, nulls last."""
    return flags.orderBy(
        F.desc_nulls_last("age"),
        F.asc_nulls_last("batch_date"),
        F.asc_nulls_last("patient_id"),
        F.asc_nulls_last("gender"),
        F.asc_nulls_last("diagnosis_description"),
        F.asc_nulls_last("senior_citizen_flag"),
    )


def weekday_counts(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per description and weekday of diagnosis (1 = Sunday ... 7 = Saturday).

    Input is typed but not cleaned: rows without an id count and a null date
    gives a null weekday.  ``by`` adds grouping columns (e.g. batch_date, to
    store counts per batch and sum them later).
    """
    return typed.groupBy(
        *by, "diagnosis_description", F.dayofweek("diagnosis_date").cast("int").alias("dayofweek")
    ).agg(F.count(F.lit(1)).alias("count"))


def merge_weekday_counts(per_batch: DataFrame) -> DataFrame:
    """The published trend: stored per-batch counts summed over batches."""
    return per_batch.groupBy("diagnosis_description", "dayofweek").agg(
        F.sum("count").cast("bigint").alias("count")
    )


def order_weekday_trend(trend: DataFrame) -> DataFrame:
    return trend.orderBy(F.desc("count"), F.asc_nulls_last("dayofweek"), F.asc_nulls_last("diagnosis_description"))
