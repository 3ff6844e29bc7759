"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text held at once by a Python task; record batches are cut to about this size.
SLICE_BYTES = 8 << 20

DEFAULT_CHECKPOINTS = "spark-checkpoints"

_loaded: dict[Hashable, Any] = {}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    It is the one named by spark.checkpoint.dir.  Only where neither the setting nor the
    context has one, a folder in the default file system's working directory is used.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or DEFAULT_CHECKPOINTS)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and go on from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def row_key() -> Column:
    """A string for the doc_id and text of a row; a null text counts as empty.

    Keys sort by doc_id, null last, so the smallest key of some rows has their smallest id.
    """
    place = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat(F.coalesce(place, F.lit("~")), F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def key_id(key: str) -> Column:
    """The doc_id that a column of row keys was made from."""
    place = F.conv(F.substring(key, 1, 16), 16, -10).cast("long").bitwiseXOR(F.lit(-(2**63)))
    return F.when(~F.col(key).startswith("~"), place)


def one_per_key(docs: DataFrame) -> DataFrame:
    """key and row, a row of docs, for each row key.

    Each task first merges its own rows, so a row that fills a third of docs is no task's burden.
    """
    return docs.select(row_key().alias("key"), F.struct("*").alias("row")).groupBy("key").agg(F.first("row").alias("row"))


def only_keys(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of docs whose row key is in kept's column key, one for each, with the columns of docs."""
    return one_per_key(docs).join(kept.select("key"), "key", "left_semi").select("row.*")


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about limit bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, batch.num_rows * limit // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def task_model(key: Hashable, build: Callable[[], Any]) -> Any:
    """The model that a Python worker holds for its tasks, built on first use.

    Workers serve one job after another, so a model makes room for the next one: only the
    latest is kept.
    """
    if key not in _loaded:
        _loaded.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _loaded[key] = build()
    return _loaded[key]


def widened(df: DataFrame, added: str) -> StructType:
    """The schema of df with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
