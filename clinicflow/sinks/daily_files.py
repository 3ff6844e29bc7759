"""Daily feed files: one headered CSV per day named ``health_data_<yyyyMMdd>.csv``.

Spark writes one part file per day (rows are hash-partitioned by day, so each
day is written by exactly one task) into a staging folder of this run; the
part files are then renamed to their feed names and the staging folder, which
this run created, is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.schema import MANDATORY_COLUMNS
from clinicflow.sinks.csv_files import CSV_OPTIONS, READ_OPTIONS

DAY_KEY = "_day"


def write_daily_files(df: DataFrame, out_dir: str, date_column: str = "diagnosis_date") -> list[str]:
    """Write rows as one CSV file per day into ``out_dir``; return the file paths."""
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    dated = df.select(
        *[F.col(c) for c in df.columns],
        F.date_format(date_column, "yyyyMMdd").alias(DAY_KEY),
    )
    for c in df.columns:
        if dict(df.dtypes)[c] == "date":
            dated = dated.withColumn(c, F.date_format(c, "yyyy-MM-dd"))
    dated.repartition(DAY_KEY).write.options(**CSV_OPTIONS).partitionBy(DAY_KEY).mode("error").csv(staging)
    return _rename_parts(spark, staging, out_dir)


def _rename_parts(spark: SparkSession, staging: str, out_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(hadoop_conf)
    written = []
    for status in fs.globStatus(path(f"{staging}/{DAY_KEY}=*/part-*")) or []:
        src = status.getPath()
        day = src.getParent().getName().split("=", 1)[1]
        dst = path(f"{out_dir}/health_data_{day}.csv")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")
        written.append(dst.toString())
    fs.delete(path(staging), True)
    return sorted(written)


def describe_daily_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per daily file: file_name, its header line and its data-line count."""
    pattern = f"{out_dir.rstrip('/')}/health_data_*.csv"
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )
    # The first line of the block that starts each file is its header.
    headers = lines.where(F.col("block_start") == 0).groupBy("file_name").agg(
        F.min_by("value", "line_no").alias("header")
    )
    schema = ", ".join(f"{c} string" for c in MANDATORY_COLUMNS)
    counts = (
        spark.read.options(**READ_OPTIONS)
        .schema(schema)
        .csv(pattern)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name", "header", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")
    )


def read_daily_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read daily files back as typed encounter rows."""
    schema = (
        "patient_id string, age int, gender string, diagnosis_code string, "
        "diagnosis_description string, diagnosis_date date"
    )
    return (
        spark.read.options(**READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(f"{out_dir.rstrip('/')}/health_data_*.csv")
    )
