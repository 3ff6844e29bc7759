"""Validation, typing, profiling and cleaning of encounter batches.

Every function is a lazy ``DataFrame -> DataFrame`` step keyed by
``batch_date``: statistics are computed per batch and never mix batches, so a
backfill of many days in one job gives the same answers as one job per day.

Per-batch statistics have one row per batch date, i.e. at most one row per
calendar day of data, which bounds their size independently of the row volume;
that is the only thing ever broadcast here.  Row-level work is hash-partitioned
on wide keys (or not shuffled at all), so a batch holding a third of all rows
does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parsing import (
    delivered_file_date,
    header_fields,
    inferred_type,
    parse_age,
    parse_iso_date,
)
from clinicflow.schema import MANDATORY_COLUMNS, TEXT_COLUMNS

DEFAULT_MIN_COPIES = 3
# Columns that the counting reports group by.
PROFILE = ("diagnosis_code", "diagnosis_description", "gender", "age")


class MissingColumnsError(ValueError):
    """A batch's files lack mandatory columns; the message names all of them."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__("missing mandatory columns: " + ", ".join(self.missing))


# ---------------------------------------------------------------- validation


def required_column_checks(files: DataFrame) -> DataFrame:
    """One row per file and mandatory column: is the name a field of the header?

    ``files`` holds ``file_id``, ``batch_date`` and ``header``.  Names compare
    exactly (case and white space significant); order and extra fields do not
    matter.
    """
    fields = header_fields("header")
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.array_contains(fields, F.lit(c)).alias("present"))
            for c in MANDATORY_COLUMNS
        ]
    )
    return files.select("file_id", "batch_date", F.inline(checks))


def missing_columns(files: DataFrame) -> DataFrame:
    """Per batch date: mandatory names absent from at least one of its files.

    The array lists each name once, in mandatory-column order; it is empty when
    every file has every column.
    """
    fields = header_fields("header")
    flags = [F.max((~F.array_contains(fields, F.lit(c))).cast("int")).alias(c) for c in MANDATORY_COLUMNS]
    per_batch = files.groupBy("batch_date").agg(*flags)
    names = F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in MANDATORY_COLUMNS])
    return per_batch.select("batch_date", F.array_compact(names).alias("missing_columns"))


def require_columns(columns: Iterable[str]) -> None:
    """Raise one error naming every mandatory column absent from ``columns``."""
    present = set(columns)
    missing = [c for c in MANDATORY_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def failed_batches(files: DataFrame) -> DataFrame:
    """Batch dates whose files lack a mandatory column, with the missing names."""
    return missing_columns(files).where(F.size("missing_columns") > 0)


# ---------------------------------------------------------------- typing


def as_batch(df: DataFrame, batch_date) -> DataFrame:
    """Tag a frame read from one day's files with its batch date.

    Every operator keys its statistics by ``batch_date``; a single day's rows
    only need this column to go through them.
    """
    return df.withColumn("batch_date", F.lit(batch_date).cast("date"))


def cast_to_schema(raw: DataFrame, by: Iterable[str] = ("batch_date",)) -> DataFrame:
    """Type the six mandatory columns and drop every other column.

    Text columns keep their value unchanged; age and diagnosis_date become null
    when the text does not parse.  No value makes the job fail.
    """
    keep = [F.col(c) for c in by]
    missing = [c for c in MANDATORY_COLUMNS if c not in raw.columns]
    src = raw.select(*raw.columns, *[F.lit(None).cast("string").alias(c) for c in missing])
    return src.select(
        *keep,
        F.col("patient_id").cast("string").alias("patient_id"),
        parse_age("age").alias("age"),
        F.col("gender").cast("string").alias("gender"),
        F.col("diagnosis_code").cast("string").alias("diagnosis_code"),
        F.col("diagnosis_description").cast("string").alias("diagnosis_description"),
        parse_iso_date("diagnosis_date").alias("diagnosis_date"),
    )


# ---------------------------------------------------------------- profiling


def _all_batches(stats: DataFrame, batches: DataFrame | None, zero_fill: Iterable[str]) -> DataFrame:
    """Give every listed batch a row, with zeros where it had no data lines."""
    if batches is None:
        return stats
    joined = batches.join(stats, "batch_date", "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in zero_fill}
    return joined.withColumns(fills)


def spread_copies(rows: DataFrame) -> DataFrame:
    """The same rows, dealt by content to tasks of limited size.

    Hardly any two rows are equal, so a grouping on all columns holds about every row
    that its task reads, and a scan may give a task millions.  Adaptive execution keeps
    the dealt parts small and splits the one that a hot row makes large.
    """
    return rows.withColumn("_content", F.xxhash64(*rows.columns)).hint("rebalance", "_content").drop("_content")


def _copies(typed: DataFrame) -> DataFrame:
    """The distinct typed rows of each batch with their number of copies."""
    rows = typed.select("batch_date", *MANDATORY_COLUMNS)
    return spread_copies(rows).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def count_duplicate_groups(
    typed: DataFrame, batches: DataFrame | None = None, min_copies: int = DEFAULT_MIN_COPIES
) -> DataFrame:
    """Per batch: distinct typed rows occurring at least ``min_copies`` times.

    Nulls equal nulls and text compares exactly.  Groups are counted, not
    surplus rows, and no row is removed.  The group-by is on all seven columns,
    so the shuffle spreads evenly and partial aggregation collapses hot copies
    before it.
    """
    stats = _copies(typed).groupBy("batch_date").agg(F.count_if(F.col("copies") >= min_copies).cast("bigint").alias("duplicate_records"))
    return _all_batches(stats, batches, ["duplicate_records"])


def profile_nulls(typed: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Per batch: number of rows whose typed value is null, per mandatory column."""
    stats = typed.groupBy("batch_date").agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in MANDATORY_COLUMNS]
    )
    return _all_batches(stats, batches, MANDATORY_COLUMNS)


def cleaning_report(
    typed: DataFrame, files: DataFrame, min_copies: int = DEFAULT_MIN_COPIES
) -> DataFrame:
    """One nested data-quality record per batch date with day files.

    Duplicate groups and null counts come from a single aggregation over the
    duplicate groups (null counts are sums of group sizes), so the typed rows
    are read once.  Batches without data lines report zeros.
    """
    stats = _copies(typed).groupBy("batch_date").agg(
        F.count_if(F.col("copies") >= min_copies).cast("bigint").alias("duplicate_records"),
        *[
            F.sum(F.when(F.col(c).isNull(), F.col("copies")).otherwise(F.lit(0))).cast("bigint").alias(c)
            for c in MANDATORY_COLUMNS
        ],
    )
    per_batch = _all_batches(stats, missing_columns(files), ["duplicate_records", *MANDATORY_COLUMNS])
    return per_batch.select(
        "batch_date",
        "missing_columns",
        "duplicate_records",
        F.struct(*[F.col(c) for c in MANDATORY_COLUMNS]).alias("columns_with_null_count"),
    )


# ---------------------------------------------------------------- cleaning


def drop_missing_ids(typed: DataFrame) -> DataFrame:
    """Rows with a patient id; every other row is kept as often as it occurs."""
    return typed.where(F.col("patient_id").isNotNull())


def count_profiles(kept: DataFrame, by: Sequence[str] = PROFILE) -> DataFrame:
    """Rows counted by batch and patient profile.

    ``rows`` is their number, ``undated_rows`` those without a diagnosis date, and
    ``diagnosis_date`` the latest date among them.
    """
    return kept.groupBy("batch_date", *by).agg(
        F.max("diagnosis_date").alias("diagnosis_date"),
        F.count_if(F.col("diagnosis_date").isNull()).alias("undated_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def imputation_stats(kept: DataFrame) -> DataFrame:
    """Per batch: exact median age, its truncation, latest date and fill counts.

    ``kept`` holds typed rows or their counts from :func:`count_profiles`.  Rows are
    counted by age first, so the median sees each age of a batch once.
    """
    counted = kept if "undated_rows" in kept.columns else count_profiles(kept, ["age"])
    return counted.groupBy("batch_date").agg(
        F.percentile("age", F.lit(0.5), F.col("rows")).cast("double").alias("median_age"),
        F.sum(F.when(F.col("age").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("age_nulls"),
        F.max("diagnosis_date").alias("latest_date"),
        F.sum("undated_rows").cast("bigint").alias("date_nulls"),
    ).select(
        "batch_date",
        "median_age",
        # Truncate toward zero: 47.5 fills as 47, -2.5 as -2.
        F.when(F.col("median_age") >= 0, F.floor("median_age")).otherwise(F.ceil("median_age")).cast("int").alias("fill_age"),
        F.when(F.col("median_age").isNotNull(), F.col("age_nulls")).otherwise(F.lit(0).cast("bigint")).alias("age_fills"),
        "latest_date",
        F.when(F.col("latest_date").isNotNull(), F.col("date_nulls")).otherwise(F.lit(0).cast("bigint")).alias("date_fills"),
    )


def fill_ages(counted: DataFrame, stats: DataFrame) -> DataFrame:
    """Counts by profile with null ages filled, ready for the reports that only count."""
    filled = F.broadcast(stats.select("batch_date", "fill_age"))
    return counted.join(filled, "batch_date", "left").withColumn("age", F.coalesce("age", "fill_age")).drop("fill_age")


def impute_median_age(kept: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Per batch: median_age, fill_age and the number of rows it fills."""
    stats = imputation_stats(kept).select(
        "batch_date", "median_age", "fill_age", F.col("age_fills").alias("filled_rows")
    )
    return _all_batches(stats, batches, ["filled_rows"])


def impute_latest_date(kept: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Per batch: latest diagnosis date and the number of rows it fills."""
    stats = imputation_stats(kept).select(
        "batch_date", "latest_date", F.col("date_fills").alias("filled_rows")
    )
    return _all_batches(stats, batches, ["filled_rows"])


def approx_median_age(kept: DataFrame, batches: DataFrame | None = None, accuracy: int = 10_000) -> DataFrame:
    """Per batch: an age whose rank is within 1/accuracy of the middle.

    ``percentile_approx`` keeps a bounded-size sketch per batch, so it is the
    cheaper choice when batches are very large and an exact median is not
    required.
    """
    stats = kept.groupBy("batch_date").agg(
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("approx_median")
    )
    return _all_batches(stats, batches, [])


def apply_imputation(kept: DataFrame, stats: DataFrame) -> DataFrame:
    """Fill null ages and dates of ``kept`` from per-batch ``stats``.

    ``stats`` has one row per batch date, so it is broadcast and the rows are
    not shuffled.
    """
    s = F.broadcast(stats.select("batch_date", "fill_age", "latest_date"))
    return kept.join(s, "batch_date", "left").select(
        "batch_date",
        "patient_id",
        F.coalesce(F.col("age"), F.col("fill_age")).alias("age"),
        "gender",
        "diagnosis_code",
        "diagnosis_description",
        F.coalesce(F.col("diagnosis_date"), F.col("latest_date")).alias("diagnosis_date"),
    )


def clean_encounters(typed: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The cleaned batch: rows with an id, null ages and dates filled per batch.

    Null gender, code and description stay null.  Pass precomputed ``stats``
    (from :func:`imputation_stats`) to reuse them across several reports.
    """
    kept = drop_missing_ids(typed)
    return apply_imputation(kept, imputation_stats(kept) if stats is None else stats)


# ---------------------------------------------------------------- feed monitoring


def file_kind(source_file: Column | str) -> Column:
    """'day', 'resend', 'partial' or 'other', from the file name."""
    name = F.regexp_extract(F.col(source_file) if isinstance(source_file, str) else source_file, r"[^/]*$", 0)
    return (
        F.when(name.rlike(r"^health_data_[0-9]{8}\.csv\z"), F.lit("day"))
        .when(name.rlike(r"^health_data_[0-9]{8}_resend\.csv\z"), F.lit("resend"))
        .when(name.rlike(r"^health_data_[0-9]{8}\.csv\.part\z"), F.lit("partial"))
        .otherwise(F.lit("other"))
    )


def feed_quality_by_file(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivered file: kind, arrival lag, data lines, header gaps and typed nulls.

    Rows are aggregated per file before meeting the manifest, so only one small
    record per file and task is shuffled, even for a file holding most rows.
    """
    per_file = cast_to_schema(rows, by=["file_id"]).groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in MANDATORY_COLUMNS],
    )
    fields = header_fields("header")
    missing = F.array_compact(
        F.array(*[F.when(~F.array_contains(fields, F.lit(c)), F.lit(c)) for c in MANDATORY_COLUMNS])
    )
    files = manifest.select(
        "file_id",
        "source_file",
        file_kind("source_file").alias("file_kind"),
        delivered_file_date("source_file").alias("batch_date"),
        "arrived_at",
        missing.alias("missing_columns"),
    )
    counts = ["row_count", *[f"null_{c}" for c in MANDATORY_COLUMNS]]
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "source_file",
        "file_kind",
        "batch_date",
        "arrived_at",
        # Arrival day in UTC, whatever the session time zone.
        F.datediff(
            F.to_date(F.to_utc_timestamp("arrived_at", F.current_timezone())), F.col("batch_date")
        ).alias("arrival_lag_days"),
        "missing_columns",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
    )


# ---------------------------------------------------------------- type inference


def infer_column_types(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per batch date and header column: the type its non-null values fit.

    ``raw`` holds the text rows of the batch's files, ``files`` their headers.
    One aggregation computes every column's type per batch; the header names are
    then matched to it.  A header name without values (or unknown to the rows)
    is 'string'.
    """
    known = [c for c in TEXT_COLUMNS if c in raw.columns]
    per_batch = raw.groupBy("batch_date").agg(*[inferred_type(F.col(c)).alias(c) for c in known])
    long = per_batch.select(
        "batch_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("inferred_type")) for c in known])),
    )
    names = files.select("batch_date", F.explode(header_fields("header")).alias("column_name")).distinct()
    return names.join(long, ["batch_date", "column_name"], "left").select(
        "batch_date", "column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type")
    )

