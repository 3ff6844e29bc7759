"""The daily encounter job and its multi-day forms.

One code path processes a *scope* of batch dates in a single Spark job:

1. archive the raw rows of the scope's day files (replace by batch), and store
   per-batch weekday counts computed from them;
2. read the archive back (columnar, pruned to the scope) and type it;
3. publish the cleaning report for every batch; clean the batches whose files
   have every mandatory column and publish the four reports for them;
4. publish the weekday trend as the sum of the stored per-batch counts, so no
   run rereads the whole history;
5. advance the progress marker after every write succeeded.

A daily run is the scope of one date; a backfill is every date; a resume is
every date from the marker on; a reprocess is one date again.  Because every
statistic is keyed by batch date, all of them give the same per-batch results.
Writes replace by batch, so reruns and retries never duplicate rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import quality, reports
from clinicflow.schema import (
    AGE_CATEGORY,
    ARCHIVE_SCHEMA,
    BATCH_TARGETS,
    CLEANING_REPORT,
    COMMON_DISEASES,
    GENDER_RATIO,
    RAW_ARCHIVE,
    REPORT_SCHEMAS,
    SENIOR_FLAG,
    TREND_COUNTS,
    TREND_COUNTS_SCHEMA,
    TREND_SCHEMA,
    WEEKDAY_TREND,
)
from clinicflow.sinks.targets import Targets
from clinicflow.sources import landing

MARKER = "_ingest_marker"
REPORT_TARGETS = (GENDER_RATIO, COMMON_DISEASES, AGE_CATEGORY, SENIOR_FLAG)
# Stored per-batch weekday counts are unique on these columns.
TREND_COUNT_KEY = ["batch_date", "diagnosis_description", "dayofweek"]
# So many shuffle partitions, sized for rows, make one partition of counts.
ROW_PARTS_PER_COUNT_PART = 8


def few_parts(counts: DataFrame) -> DataFrame:
    """Counts in fewer partitions, to be kept.

    Kept data stays in as many partitions as it was shuffled to, and everything that
    uses it reads them all.  Those are sized for rows, and counts are far smaller.
    """
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.coalesce(max(1, parts // ROW_PARTS_PER_COUNT_PART))


class MarkerStore:
    """The progress record (landing root, next batch date) kept beside the targets.

    It starts from a seed: a table with the deployment's initial record, or the
    record itself.  A record is added only after a run's writes succeeded, and the
    newest one counts, so an interrupted write leaves the earlier progress.
    """

    SCHEMA = "file_path string, file_date string, written_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed_path: str | None = None,
        seed: tuple[str, dt.date] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.seed_path = seed_path
        self.seed = seed

    def read(self) -> tuple[str, dt.date]:
        try:
            records = self.spark.read.schema(self.SCHEMA).parquet(self.path)
            newest = records.orderBy(F.desc("written_at"), F.desc("file_date")).first()
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            newest = None
        if newest is not None:
            return newest["file_path"], landing.parse_batch_date(newest["file_date"])
        if self.seed is not None:
            return self.seed
        if self.seed_path is None:
            raise ValueError(f"no progress record at {self.path}")
        return landing.read_marker(self.spark, self.seed_path)

    def write(self, root: str, next_date: dt.date) -> None:
        row = [(root, next_date.strftime("%Y%m%d"), dt.datetime.now(dt.UTC))]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class EncounterPipeline:
    """Archive, clean and publish batches of a landing area into ``targets``."""

    def __init__(
        self,
        spark: SparkSession,
        manifest: DataFrame,
        rows: DataFrame,
        targets: Targets,
        marker: MarkerStore | None = None,
        min_copies: int = quality.DEFAULT_MIN_COPIES,
    ):
        self.spark = spark
        self.manifest = manifest
        self.rows = rows
        self.targets = targets
        self.marker = marker
        self.min_copies = min_copies

    # ------------------------------------------------------------ scope

    def day_files(self, root: str | None = None) -> DataFrame:
        return landing.day_files(self.manifest, root)

    def dates_with_files(self, root: str | None = None, since: dt.date | None = None) -> list[dt.date]:
        """Batch dates that have a day file (one small row per date)."""
        dates = landing.batch_dates(self.manifest, root)
        if since is not None:
            dates = dates.where(F.col("batch_date") >= F.lit(since))
        return sorted(r["batch_date"] for r in dates.collect())

    # ------------------------------------------------------------ steps

    def archive(self, files: DataFrame, scope: list[dt.date]) -> None:
        """Archive the scope's raw rows and store their per-batch weekday counts."""
        within = landing.file_id_range(files)
        raw = landing.rows_of(files, self.rows, within).select(*ARCHIVE_SCHEMA.fieldNames())
        # Per-batch line counts read only the file_id column of the rows.
        counted = landing.rows_of(files, self.rows.select("file_id"), within).groupBy("batch_date").count()
        with_rows = {r["batch_date"] for r in counted.collect()}
        empty = [d for d in scope if d not in with_rows]
        # The archive is read back as the input of the reports, so it never holds a batch twice.
        self.targets.write_batches(RAW_ARCHIVE, raw, empty_batches=empty, always_replace=True)
        archived = self.archived(scope)
        counts = reports.weekday_counts(quality.cast_to_schema(archived), by=["batch_date"])
        self.targets.write_batches(
            TREND_COUNTS, counts, empty_batches=empty, key=TREND_COUNT_KEY, always_replace=True
        )

    def archived(self, scope: Iterable[dt.date]) -> DataFrame:
        """Archived rows of the scope (partition-pruned read)."""
        return self.targets.read(RAW_ARCHIVE, ARCHIVE_SCHEMA).where(F.col("batch_date").isin(list(scope)))

    def publish(self, typed: DataFrame, files: DataFrame, scope: list[dt.date], failed: set[dt.date]) -> None:
        """Cleaning report for every batch; the four reports for valid batches; the trend.

        The rows are counted once by batch, disease, gender and age.  These counts
        are kept, and give the medians and all reports but the senior list, which
        needs the rows themselves.
        """
        report = quality.cleaning_report(typed, files, self.min_copies)
        valid = [d for d in scope if d not in failed]
        kept = quality.drop_missing_ids(typed).where(F.col("batch_date").isin(valid))
        counted = few_parts(quality.count_profiles(kept)).persist()
        # One row per batch.
        stats = quality.imputation_stats(counted).coalesce(1).persist()
        clean = quality.fill_ages(counted, stats)
        try:
            with_clean_rows = {r["batch_date"] for r in stats.select("batch_date").collect()}
            empty = sorted(failed | {d for d in valid if d not in with_clean_rows})
            outputs = {
                CLEANING_REPORT: (report, [], ["batch_date"]),
                GENDER_RATIO: (reports.disease_gender_ratio(clean), empty, ["batch_date", "diagnosis_code"]),
                COMMON_DISEASES: (reports.disease_frequency(clean), empty, ["batch_date", "disease"]),
                AGE_CATEGORY: (
                    reports.age_band_counts(clean),
                    empty,
                    ["batch_date", "age_group", "diagnosis_description", "diagnosis_code"],
                ),
                SENIOR_FLAG: (reports.senior_flag_rows(quality.apply_imputation(kept, stats)), empty, None),
            }
            # The five writes are independent jobs, submitted together so small
            # batches do not leave the cluster idle between commits.  Any
            # failure is raised before the trend or the marker moves.
            with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
                futures = [
                    pool.submit(self.targets.write_batches, name, df, gone, key)
                    for name, (df, gone, key) in outputs.items()
                ]
                for f in futures:
                    f.result()
        finally:
            stats.unpersist()
            counted.unpersist()
        self.publish_trend()

    def publish_trend(self) -> None:
        """The weekday trend: stored per-batch counts summed over every batch."""
        stored = self.targets.read(TREND_COUNTS, TREND_COUNTS_SCHEMA)
        trend = reports.merge_weekday_counts(stored)
        self.targets.write_whole(WEEKDAY_TREND, trend, key=["diagnosis_description", "dayofweek"])

    # ------------------------------------------------------------ summaries

    def summary(self, scope: list[dt.date], with_archive: bool = True) -> DataFrame:
        """Rows read back per target and batch, plus the trend with a null batch."""
        names = ([RAW_ARCHIVE] if with_archive else []) + [CLEANING_REPORT, *REPORT_TARGETS]
        schemas = {RAW_ARCHIVE: ARCHIVE_SCHEMA, **REPORT_SCHEMAS}
        parts = [self.targets.batch_counts(n, schemas[n], scope) for n in names]
        parts.append(self.targets.whole_count(WEEKDAY_TREND, TREND_SCHEMA))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ------------------------------------------------------------ jobs

    def run_scope(
        self,
        scope: list[dt.date],
        root: str | None = None,
        raise_on_missing: bool = False,
        files: DataFrame | None = None,
        clear_failed: bool = False,
    ) -> set[dt.date]:
        """Archive and publish a set of batch dates; return those missing columns.

        ``files`` are the day files to use (default: the manifest's day files
        for the scope); a batch is always processed over all its files together.
        With ``clear_failed``, batches that lack columns also lose their earlier reports.
        """
        if files is None:
            files = self.day_files(root)
        files = files.where(F.col("batch_date").isin(scope))
        self.archive(files, scope)
        missing = {r["batch_date"]: list(r["missing_columns"]) for r in quality.failed_batches(files).collect()}
        if raise_on_missing and missing:
            for name in BATCH_TARGETS if clear_failed else ():
                nothing = self.spark.createDataFrame([], REPORT_SCHEMAS[name])
                self.targets.write_batches(name, nothing, empty_batches=set(missing))
            names = [c for c in quality.MANDATORY_COLUMNS if any(c in m for m in missing.values())]
            raise quality.MissingColumnsError(names)
        typed = quality.cast_to_schema(self.archived(scope))
        self.publish(typed, files, scope, set(missing))
        return set(missing)

    def daily_run(self, batch_date: str | dt.date | None = None) -> DataFrame:
        """Process one batch date (default: the marker's) and advance the marker.

        Fails without writing when the date has no day file.  When a day file
        lacks mandatory columns the raw rows are archived, then the run fails
        naming every missing column and the marker stays.
        """
        root, next_date = self._marker()
        d = next_date if batch_date is None else landing.parse_batch_date(batch_date)
        landing.require_day_files(self.day_files(root), d)
        self.run_scope([d], root, raise_on_missing=True)
        self._advance(root, d)
        return self.summary([d])

    def backfill(self) -> DataFrame:
        """Process every batch date with a day file in one job."""
        root = self._marker()[0] if self.marker else None
        scope = self.dates_with_files(root)
        if scope:
            self.run_scope(scope, root)
            self._advance(root, scope[-1])
        return self.summary(scope)

    def resume(self) -> DataFrame:
        """Process every batch date from the marker on; gaps do not block."""
        root, start = self._marker()
        scope = self.dates_with_files(root, since=start)
        if scope:
            self.run_scope(scope, root)
            self._advance(root, scope[-1])
        return self.summary(scope)

    def reprocess(self, batch_date: str | dt.date) -> DataFrame:
        """Replace everything one batch date holds with one daily run's result.

        Leaves the marker as it is.  A batch missing mandatory columns ends as
        a first daily run leaves it: archived, no reports, and the error raised.
        """
        d = landing.parse_batch_date(batch_date)
        root = self._marker()[0] if self.marker else None
        landing.require_day_files(self.day_files(root), d)
        self.run_scope([d], root, raise_on_missing=True, clear_failed=True)
        return self.summary([d])

    def publish_all(self) -> DataFrame:
        """Publish the reports of every batch straight from the landing rows.

        Unlike the daily job this keeps no archive: per-batch weekday counts are
        stored from the typed day-file rows and the trend is their sum.
        """
        files = self.day_files()
        scope = self.dates_with_files()
        typed = quality.cast_to_schema(landing.rows_of(files, self.rows))
        self.targets.write_batches(
            TREND_COUNTS, reports.weekday_counts(typed, by=["batch_date"]), key=TREND_COUNT_KEY, always_replace=True
        )
        failed = {r["batch_date"] for r in quality.failed_batches(files).collect()}
        self.publish(typed, files, scope, failed)
        return self.summary(scope, with_archive=False)

    # ------------------------------------------------------------ marker

    def _marker(self) -> tuple[str | None, dt.date | None]:
        if self.marker is None:
            raise ValueError("this job needs a progress marker")
        return self.marker.read()

    def _advance(self, root: str | None, last: dt.date) -> None:
        if self.marker is not None and root is not None:
            self.marker.write(root, last + dt.timedelta(days=1))
