"""Headered CSV files: export of archived rows and their read-back.

Values must survive the round trip byte for byte: leading and trailing spaces,
commas, double quotes, line breaks and non-ASCII letters.  Quoting is RFC 4180
style (a quote inside a value is doubled), white space is never trimmed, a null
is written as an empty unquoted field and empty text as ``""``, and files are
read back with multi-line records enabled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Reading: an unquoted empty field becomes the parser's null marker and then
# null, while a quoted empty field stays empty text.  The marker is a NUL
# character, which text fields of these files never hold.
READ_NULL_MARKER = "\u0000"
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_batches_csv(df: DataFrame, path: str, partition: str = "batch_date") -> None:
    """Write rows as headered CSV, one folder ``<partition>=<value>`` per batch.

    Batches present in ``df`` are replaced; other folders stay as they are.
    A batch's rows meet in one task unless they are many, which keeps files few.
    """
    (
        df.hint("rebalance", partition)
        .write.options(**CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(partition)
        .csv(path)
    )


def read_batches_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV folders written by :func:`write_batches_csv`, binding columns by name.

    ``schema`` lists the partition column and the data columns; the header of
    every file is checked against it, so a file with other columns fails
    instead of silently shifting values.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
        .select(*schema.fieldNames())
    )
