"""One trusted encounter history from all deliveries, and what follow-up reads from it.

Batches may be delivered again and catalog texts are typed in many ways.  The
history takes the latest usable version of each file, matches every row to the
diagnosis catalog and marks rows that name no patient or no clear diagnosis.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from clinicflow.functions.labels import senior_flag
from clinicflow.functions.parsing import EDGE_SPACE_PATTERN, delivered_file_date, header_fields
from clinicflow.operators.quality import cast_to_schema, file_kind, spread_copies
from clinicflow.schema import MANDATORY_COLUMNS
from clinicflow.sources.landing import rows_of

# Walk-ins without a registration share this id.
WALK_IN_ID = "P0"
# Ages outside this range are entry errors.
LOWEST_AGE, HIGHEST_AGE = 0, 120

# A surge compares the cases of one week with the mean of the four weeks before it.
WEEK_DAYS = 7
BASELINE_WEEKS = 4
SURGE_FACTOR = 1.5

RETURN_DAYS = 30

# Visits for a disease further apart than this belong to different illness episodes.
EPISODE_GAP_DAYS = 30


@F.arrow_udf(StringType())
def composed_letters(text: pa.Array) -> pa.Array:
    """Text with each letter and its accents as one character, where Unicode has one."""
    # Each spelling once: a batch has few.  Arrow's own utf8_normalize takes letters apart in every form.
    spellings = text.dictionary_encode()
    composed = [unicodedata.normalize("NFC", spelling) for spelling in spellings.dictionary.to_pylist()]
    return pa.array(composed, pa.string()).take(spellings.indices)


def trimmed(text: Column | str) -> Column:
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def match_key(text: Column | str) -> Column:
    """Equal for texts that differ only in case, outer white space, letter composition or apostrophe."""
    return F.lower(trimmed(F.translate(composed_letters(text), "’", "'")))


def current_files(manifest: DataFrame) -> DataFrame:
    """Per feed folder and batch date, the complete file that arrived last.

    Day files and re-deliveries compete; files whose header lacks a mandatory
    column do not.  Of files that arrived together the highest file_id wins.
    """
    complete = F.forall(F.array(*map(F.lit, MANDATORY_COLUMNS)), lambda c: F.array_contains(header_fields("header"), c))
    candidates = manifest.where(file_kind("source_file").isin("day", "resend") & complete).select(
        F.regexp_replace("source_file", r"[^/]*$", "").alias("folder"),
        delivered_file_date("source_file").alias("batch_date"),
        F.struct("arrived_at", "file_id", "source_file").alias("file"),
    )
    latest = candidates.where(F.col("batch_date").isNotNull()).groupBy("folder", "batch_date").agg(F.max("file").alias("file"))
    return latest.select("file.file_id", "file.source_file", "batch_date")


def encounter_history(manifest: DataFrame, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of the current files, typed, matched to the catalog, with a reason if unusable.

    The catalog is looked up by code and by description.  If only one of them is
    known it decides; if both are known they must mean the same entry.  Accepted
    rows carry the catalog's spelling, rejected ones keep what was delivered.
    ``reject_reason`` is 'patient' for a missing or blank id, 'diagnosis' for an
    unknown or contradictory diagnosis, and null for accepted rows.

    Each match key yields one catalog entry, so no row is ever multiplied.
    """
    entry = F.struct("diagnosis_code", "diagnosis_description")
    entries = catalog.select(
        entry.alias("entry"),
        match_key("diagnosis_code").alias("code_key"),
        match_key("diagnosis_description").alias("description_key"),
    )
    by_code = entries.groupBy("code_key").agg(
        F.min("entry").alias("by_code"), F.min_by("description_key", "entry").alias("expected_key")
    )
    by_description = entries.groupBy("description_key").agg(F.min("entry").alias("by_description"))

    typed = cast_to_schema(rows_of(current_files(manifest), rows), by=("batch_date", "source_file"))
    matched = (
        typed.withColumns(
            {
                "patient_id": F.upper(trimmed("patient_id")),
                "code_key": match_key("diagnosis_code"),
                "description_key": match_key("diagnosis_description"),
            }
        )
        .join(by_code, "code_key", "left")
        .join(by_description, "description_key", "left")
    )
    found = F.coalesce("by_code", "by_description")
    contradictory = (
        F.col("by_code").isNotNull()
        & F.col("by_description").isNotNull()
        & ~F.col("description_key").eqNullSafe(F.col("expected_key"))
    )
    reason = F.when(F.coalesce("patient_id", F.lit("")) == "", "patient").when(found.isNull() | contradictory, "diagnosis")
    accepted = F.col("reject_reason").isNull()
    return matched.withColumns({"found": found, "reject_reason": reason}).select(
        "batch_date",
        "source_file",
        "patient_id",
        "age",
        "gender",
        *[
            F.when(accepted, F.col(f"found.{c}")).otherwise(F.col(c)).alias(c)
            for c in ("diagnosis_code", "diagnosis_description")
        ],
        "diagnosis_date",
        "reject_reason",
    )


def accepted_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("reject_reason").isNull())


def registered_patients(history: DataFrame) -> DataFrame:
    """Accepted rows of patients with an id of their own."""
    return accepted_rows(history).where(F.col("patient_id") != WALK_IN_ID)


def disease_surges(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog disease and day: the week's cases against the level of the four weeks before.

    Days run from the first with a full comparison period to the latest batch
    date.  Whole weeks are compared, so quiet weekends raise no flag.  Rows
    collapse to one count per disease and day before any window sees them.
    """
    lookback = WEEK_DAYS * (BASELINE_WEEKS + 1) - 1
    span = history.agg(
        F.date_add(F.min("batch_date"), lookback).alias("first"), F.max("batch_date").alias("last")
    )
    days = span.where("first <= last").select(F.sequence("first", "last")).scalar()
    disease = ("diagnosis_code", "diagnosis_description")
    cases = accepted_rows(history).where(F.col("diagnosis_date").isNotNull())
    daily = cases.groupBy(*disease, F.col("diagnosis_date").alias("as_of")).agg(F.count(F.lit(1)).alias("cases"))
    reported = catalog.select(*disease, F.explode(days).alias("as_of"), F.lit(0).cast("bigint").alias("cases"))
    per_day = (
        daily.withColumn("reported", F.lit(False))
        .unionByName(reported.withColumn("reported", F.lit(True)))
        .groupBy(*disease, "as_of")
        .agg(F.sum("cases").alias("cases"), F.bool_or("reported").alias("reported"))
    )
    timeline = Window.partitionBy(*disease).orderBy(F.unix_date("as_of"))
    week = F.sum("cases").over(timeline.rangeBetween(1 - WEEK_DAYS, 0))
    before = F.coalesce(F.sum("cases").over(timeline.rangeBetween(-lookback, -WEEK_DAYS)), F.lit(0))
    return (
        per_day.withColumns({"cases_7d": week, "weekly_baseline": before / F.lit(float(BASELINE_WEEKS))})
        .where("reported")
        .select(
            *disease,
            "as_of",
            "cases_7d",
            "weekly_baseline",
            (F.col("cases_7d") > F.col("weekly_baseline") * SURGE_FACTOR).alias("surge"),
        )
    )


def patient_register(history: DataFrame) -> DataFrame:
    """One record per registered patient: visits, diagnoses, highest plausible age, senior or not.

    A visit is a distinct diagnosis date, so repeated lines change nothing.
    """
    plausible = F.when(F.col("age").between(LOWEST_AGE, HIGHEST_AGE), F.col("age"))
    return (
        registered_patients(history)
        .groupBy("patient_id")
        .agg(
            F.size(F.collect_set("diagnosis_date")).cast("bigint").alias("visits"),
            F.min("diagnosis_date").alias("first_visit"),
            F.max("diagnosis_date").alias("last_visit"),
            F.array_sort(F.collect_set("diagnosis_code")).alias("diagnoses"),
            F.max(plausible).alias("age"),
        )
        .withColumn("senior_citizen_flag", senior_flag("age"))
    )


def return_visits(history: DataFrame) -> DataFrame:
    """Per disease: visits, and how many were followed by another of the same patient within 30 days.

    A visit (patient and date) counts once for each of its diseases.  Visits too
    recent for a full follow-up period count only as returns.
    """
    latest = history.agg(F.max("batch_date")).scalar()
    visits = (
        registered_patients(history)
        .where(F.col("diagnosis_date").isNotNull())
        .groupBy("patient_id", "diagnosis_date")
        .agg(F.collect_set(F.struct("diagnosis_code", "diagnosis_description")).alias("diseases"))
    )
    following = F.lead("diagnosis_date").over(Window.partitionBy("patient_id").orderBy("diagnosis_date"))
    returned = F.coalesce(F.date_diff(following, "diagnosis_date") <= RETURN_DAYS, F.lit(False))
    counted = visits.withColumn("returned", returned).where(F.col("diagnosis_date") <= F.date_sub(latest, RETURN_DAYS))
    return (
        counted.select("returned", F.inline("diseases"))
        .groupBy("diagnosis_code", "diagnosis_description")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("returned").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("visits"))
    )


def illness_episodes(history: DataFrame, gap_days: dict[str, int] | None = None) -> DataFrame:
    """Per registered patient and disease, the visits that belong to one illness.

    Successive visits (distinct dates) are one episode while they are at most the disease's
    gap apart; ``gap_days`` names it by diagnosis code, EPISODE_GAP_DAYS holds for all others.
    A patient's visits for a disease are distinct days, so no window holds many rows.
    """
    patient = ("patient_id", "diagnosis_code")
    dated = registered_patients(history).where(F.col("diagnosis_date").isNotNull())
    visits = spread_copies(dated.select(*patient, "diagnosis_date")).distinct()
    gap = F.lit(EPISODE_GAP_DAYS)
    for code, days in (gap_days or {}).items():
        gap = F.when(F.col("diagnosis_code") == code, days).otherwise(gap)
    timeline = Window.partitionBy(*patient).orderBy("diagnosis_date")
    day, place = F.col("diagnosis_date"), F.row_number().over(timeline)
    first = F.coalesce(F.date_diff(day, F.lag(day).over(timeline)) > gap, F.lit(True))
    last = F.coalesce(F.date_diff(F.lead(day).over(timeline), day) > gap, F.lit(True))
    # Of each episode only its first and last visit go on: neighbours, so no grouping has to hold all episodes.
    edges = visits.withColumns({"first": first, "last": last, "place": place}).where("first or last")
    end = F.struct("diagnosis_date", "place")
    ended = edges.withColumn("end", F.when(F.col("last"), end).otherwise(F.lead(end).over(timeline))).where("first")
    return ended.select(
        *patient,
        day.alias("first_visit"),
        F.col("end.diagnosis_date").alias("last_visit"),
        (F.col("end.place") - F.col("place") + 1).cast("bigint").alias("visits"),
    )
