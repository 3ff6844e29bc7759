"""Ready-made queries over a folder of landing tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet tables
``landing_files``, ``encounter_rows`` (and, where needed, ``ingest_marker`` and
``diagnosis_catalog``) and returns a lazy ``DataFrame``.  They treat every batch
date with a day file as one batch; the operators in :mod:`clinicflow.operators`
do the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import combinations, deliveries, history, quality, repairs, reports
from clinicflow.schema import TEXT_COLUMNS
from clinicflow.sources import landing


class LandingArea:
    """The landing tables of one folder, with the derived frames reports share."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.manifest, self.rows = landing.landing_tables(spark, tables_dir)

    @property
    def day_files(self) -> DataFrame:
        return landing.day_files(self.manifest)

    @property
    def batches(self) -> DataFrame:
        return landing.batch_dates(self.manifest)

    @property
    def day_rows(self) -> DataFrame:
        return landing.rows_of(self.day_files, self.rows)

    @property
    def typed(self) -> DataFrame:
        return quality.cast_to_schema(self.day_rows)

    @property
    def kept(self) -> DataFrame:
        return quality.drop_missing_ids(self.typed)

    @property
    def clean(self) -> DataFrame:
        return quality.clean_encounters(self.typed)

    @property
    def catalog(self) -> DataFrame:
        return landing.load_table(self.spark, self.tables_dir, "diagnosis_catalog")

    def marker(self) -> tuple[str, dt.date]:
        return landing.read_marker(self.spark, f"{self.tables_dir.rstrip('/')}/ingest_marker.parquet")


# ---------------------------------------------------------------- sources


def read_daily_file(spark: SparkSession, tables_dir: str, batch_date: str | dt.date | None = None) -> DataFrame:
    """Raw rows of one batch date's day files (default: the stored marker's date)."""
    area = LandingArea(spark, tables_dir)
    root, marker_date = area.marker()
    d = marker_date if batch_date is None else batch_date
    return landing.read_daily_rows(area.manifest, area.rows, d, root).drop("batch_date")


def read_history_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of every history file, re-deliveries included."""
    area = LandingArea(spark, tables_dir)
    return landing.read_history_rows(area.manifest, area.rows).select(
        "source_file", "batch_date", *TEXT_COLUMNS
    )


def preview_rows(
    spark: SparkSession,
    tables_dir: str,
    batch_date: str | dt.date | None = None,
    n: int = 5,
    repeatable: bool = False,
) -> DataFrame:
    """The first ``n`` raw rows of one batch date's day files, for inspection.

    Any ``n`` rows by default (the cheapest: a limit stops the scan early);
    with ``repeatable`` the rows first in column order, which Spark plans as a
    top-n per partition rather than a full sort.
    """
    rows = read_daily_file(spark, tables_dir, batch_date)
    if repeatable:
        rows = rows.orderBy(*[F.asc_nulls_last(c) for c in rows.columns])
    return rows.limit(n)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch date and header column: the type its values would infer to."""
    area = LandingArea(spark, tables_dir)
    return quality.infer_column_types(area.day_rows, area.day_files)


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: kind, arrival lag, data lines, missing header columns, typed nulls."""
    area = LandingArea(spark, tables_dir)
    return quality.feed_quality_by_file(area.manifest, area.rows)


# ---------------------------------------------------------------- validation and cleaning


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day file and mandatory column: whether the header names it."""
    return quality.required_column_checks(LandingArea(spark, tables_dir).day_files)


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-file rows with the six mandatory columns typed; junk values become null."""
    return LandingArea(spark, tables_dir).typed


def count_duplicate_groups(spark: SparkSession, tables_dir: str, min_copies: int = quality.DEFAULT_MIN_COPIES) -> DataFrame:
    """Per batch: distinct typed rows occurring at least ``min_copies`` times (rows are kept)."""
    area = LandingArea(spark, tables_dir)
    return quality.count_duplicate_groups(area.typed, area.batches, min_copies)


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: typed nulls per mandatory column, before any repair."""
    area = LandingArea(spark, tables_dir)
    return quality.profile_nulls(area.typed, area.batches)


def drop_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that have a patient id, repeats kept."""
    return LandingArea(spark, tables_dir).kept


def impute_median_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: exact median age of rows with an id, its truncation and how many ages it fills."""
    area = LandingArea(spark, tables_dir)
    return quality.impute_median_age(area.kept, area.batches)


def impute_latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: latest diagnosis date of rows with an id and how many dates it fills."""
    area = LandingArea(spark, tables_dir)
    return quality.impute_latest_date(area.kept, area.batches)


def approx_median_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: an approximate median age with a bounded rank error, for very large batches."""
    area = LandingArea(spark, tables_dir)
    return quality.approx_median_age(area.kept, area.batches)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: missing mandatory columns, duplicate groups and null counts, nested."""
    area = LandingArea(spark, tables_dir)
    return quality.cleaning_report(area.typed, area.day_files)


def clean_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned batch every report reads: rows with an id, ages and dates filled per batch."""
    return LandingArea(spark, tables_dir).clean


# ---------------------------------------------------------------- reports


def gender_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per batch and code, with one count column for men and one for women."""
    return reports.gender_pivot(LandingArea(spark, tables_dir).clean)


def disease_gender_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male-to-female ratio per batch and code, to show which diseases lean to one gender."""
    return reports.disease_gender_ratio(LandingArea(spark, tables_dir).clean)


def disease_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per batch and disease description, most frequent first."""
    return reports.order_disease_frequency(reports.disease_frequency(LandingArea(spark, tables_dir).clean))


def top_diseases(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most common diseases per batch, ties broken by name."""
    return reports.top_diseases(LandingArea(spark, tables_dir).clean, k).orderBy("batch_date", "rank")


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row labelled with its age band."""
    return reports.age_bands(LandingArea(spark, tables_dir).clean)


def age_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per batch, age band, description and code: the age profile of each disease."""
    return reports.order_age_band_counts(reports.age_band_counts(LandingArea(spark, tables_dir).clean))


def senior_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row flagged Y when the patient is 60 or older, oldest first, for follow-up lists."""
    return reports.order_senior_flag(reports.senior_flag_rows(LandingArea(spark, tables_dir).clean))


def weekday_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday counts over the whole file history, typed but not cleaned."""
    area = LandingArea(spark, tables_dir)
    history = quality.cast_to_schema(landing.read_history_rows(area.manifest, area.rows))
    return reports.order_weekday_trend(reports.weekday_counts(history))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after their batch date was first published."""
    return deliveries.late_deliveries(
        landing.load_table(spark, tables_dir, "landing_files"), landing.load_table(spark, tables_dir, "batch_runs")
    )


# ---------------------------------------------------------------- history and follow-up


def encounter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest version of each file, matched to the catalog; unusable ones carry a reason."""
    area = LandingArea(spark, tables_dir)
    return history.encounter_history(area.manifest, area.rows, area.catalog)


def disease_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disease and day: a week's cases, the usual weekly level and whether it is well exceeded."""
    return history.disease_surges(encounter_history(spark, tables_dir), LandingArea(spark, tables_dir).catalog)


def patient_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per registered patient, for follow-up."""
    return history.patient_register(encounter_history(spark, tables_dir))


def return_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disease: how many visits are followed by another of the same patient within 30 days."""
    return history.return_visits(encounter_history(spark, tables_dir))


def illness_episodes(spark: SparkSession, tables_dir: str, gap_days: dict[str, int] | None = None) -> DataFrame:
    """Each patient's visits for the same disease, grouped into illness episodes."""
    return history.illness_episodes(encounter_history(spark, tables_dir), gap_days)


def diagnosis_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries that rows rejected for their diagnosis may have meant, within two edits."""
    return repairs.diagnosis_repairs(encounter_history(spark, tables_dir), LandingArea(spark, tables_dir).catalog)


def disease_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of diseases that the same patients have, and how much more often than by chance."""
    return combinations.disease_combinations(patient_register(spark, tables_dir))
