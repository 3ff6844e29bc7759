"""The landing area as tables: a file manifest plus the parsed rows of each file.

Clinic feeds drop headered CSV files into ``<root>/feed_NNN/``.  Ingestion keeps
two tables:

* the manifest (``landing_files``): one record per arrived file with its path,
  arrival time and header line;
* the rows (``encounter_rows``): one row per data line, every value as text under
  the column its file's header names, keyed by the file's ``file_id``.

Which files belong to which batch is decided by name alone:
``health_data_<yyyyMMdd>.csv`` is the day file of that batch date, ``_resend.csv``
files are re-deliveries (history only) and ``.csv.part`` files are interrupted
uploads (never read).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.parsing import day_file_date, delivered_file_date
from clinicflow.schema import TEXT_COLUMNS


class NoDayFileError(FileNotFoundError):
    """Raised when a batch date has no day file in the landing area."""


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The (manifest, rows) pair of a landing area stored as Parquet tables."""
    return load_table(spark, tables_dir, "landing_files"), load_table(spark, tables_dir, "encounter_rows")


def parse_batch_date(value: str | dt.date) -> dt.date:
    """Accept a date or its yyyyMMdd / yyyy-MM-dd text."""
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    fmt = "%Y%m%d" if len(text) == 8 else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def day_files(manifest: DataFrame, root: str | None = None) -> DataFrame:
    """Day files of the manifest with their batch date.

    ``root`` restricts the files to one landing area (a path prefix); every feed
    folder below it counts.
    """
    files = manifest.select(
        "file_id",
        "source_file",
        "header",
        day_file_date("source_file").alias("batch_date"),
    ).where(F.col("batch_date").isNotNull())
    if root:
        files = files.where(F.col("source_file").startswith(root))
    return files


def history_files(manifest: DataFrame) -> DataFrame:
    """Files the history reads: names ending in 'csv' (day files and re-deliveries)."""
    return manifest.where(F.col("source_file").endswith("csv")).select(
        "file_id",
        "source_file",
        "header",
        delivered_file_date("source_file").alias("batch_date"),
    )


def file_id_range(files: DataFrame) -> Column:
    """A condition on file_id that holds for all given files, as a range for the scan."""
    low, high = files.agg(F.min("file_id"), F.max("file_id")).first()
    return F.lit(False) if low is None else F.col("file_id").between(low, high)


def rows_of(files: DataFrame, rows: DataFrame, within: Column | None = None) -> DataFrame:
    """Data lines of the given files: batch_date, source_file and the text columns.

    The manifest side is small per batch but grows with the number of feeds, so
    no broadcast is forced: adaptive execution broadcasts it when its measured
    size allows and keeps a shuffle join (with skew splitting) beyond that.

    ``within`` (from :func:`file_id_range`) also filters the rows scan.  Where
    ids follow the order of arrival, Parquet row-group statistics then skip
    everything but the wanted days.
    """
    if within is not None:
        rows = rows.where(within)
    cols = [F.col(c) for c in TEXT_COLUMNS if c in rows.columns]
    cols += [F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS if c not in rows.columns]
    return rows.join(files.select("file_id", "batch_date", "source_file"), "file_id").select(
        "batch_date", "source_file", *cols
    )


def require_day_files(files: DataFrame, batch_date: dt.date) -> None:
    """Fail when no day file exists for ``batch_date``."""
    if files.where(F.col("batch_date") == F.lit(batch_date)).isEmpty():
        raise NoDayFileError(f"no day file health_data_{batch_date:%Y%m%d}.csv in the landing area")


def read_daily_rows(
    manifest: DataFrame, rows: DataFrame, batch_date: str | dt.date, root: str | None = None
) -> DataFrame:
    """All rows of one batch date's day files, from every feed folder.

    Raises :class:`NoDayFileError` when the date has no day file.
    """
    d = parse_batch_date(batch_date)
    files = day_files(manifest, root).where(F.col("batch_date") == F.lit(d))
    require_day_files(files, d)
    return rows_of(files, rows, file_id_range(files))


def read_history_rows(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Every row of every history file (day files and re-deliveries)."""
    return rows_of(history_files(manifest), rows)


def batch_dates(manifest: DataFrame, root: str | None = None) -> DataFrame:
    """One row per batch date that has at least one day file (empty files count)."""
    return day_files(manifest, root).select("batch_date").distinct()


def read_marker(spark: SparkSession, path: str) -> tuple[str, dt.date]:
    """The stored progress record: (landing root, next batch date)."""
    row = spark.read.parquet(path).select("file_path", "file_date").first()
    if row is None:
        raise ValueError(f"no progress record at {path}")
    return row["file_path"], parse_batch_date(row["file_date"])

