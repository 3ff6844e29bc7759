"""Published targets: named folders (Parquet or JSON) or document-store collections.

Per-batch targets are partitioned by ``batch_date``.  In ``replace`` mode a
write replaces exactly the batches it covers (dynamic partition overwrite), so
a rerun or a retried micro-batch never duplicates rows and other batches stay
untouched; ``append`` mode only adds.  A batch whose new result is empty is
replaced by an empty partition, so rows of an earlier attempt cannot survive.

For a document store (``fmt='mongodb'`` with the connector's options), each
document gets a deterministic ``_id`` and replace mode upserts on it: ids are
derived from the row's content and its occurrence number among identical rows,
so reruns hit the same documents while repeated lines stay distinct.  A connector
cannot delete, so documents that a batch no longer has are marked as retired;
:meth:`Targets.read` skips them, and so should any other reader.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Marks documents that a later run of their batch no longer has.
RETIRED = "retired"

FILE_FORMATS = ("parquet", "json")
DOCUMENT_FORMATS = ("mongodb",)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's targets below the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names the cluster's shared folder; when it is unset,
    a folder in the default file system's working directory is used, which a
    cluster shares too.
    """
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose only the conf.
        base = None
    base = base or spark.conf.get("spark.checkpoint.dir", None) or "spark-checkpoints"
    return f"{base.rstrip('/')}/clinicflow/{name}-{uuid.uuid4().hex[:12]}"


def with_document_ids(df: DataFrame, key: Iterable[str] | None = None) -> DataFrame:
    """Add a deterministic ``_id``.

    With a ``key`` (columns unique per row) the id hashes the key.  Without one,
    identical rows are collapsed by a partial aggregation and re-expanded with
    an occurrence number, so the ids of n identical rows are always the same n
    values, however the data is partitioned.
    """
    cols = list(df.columns)
    if key:
        return df.withColumn("_id", F.sha2(F.to_json(F.struct(*key)), 256))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = counted.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return expanded.select(
        *cols,
        F.concat_ws("-", F.sha2(F.to_json(F.struct(*cols)), 256), F.col("_n").cast("string")).alias("_id"),
    )


class Targets:
    """A set of named outputs under one root (folder or database).

    ``options`` are passed to the writer and reader unchanged (for example the
    connection settings of a document store).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        mode: str = "replace",
        options: dict[str, str] | None = None,
    ):
        if fmt not in FILE_FORMATS + DOCUMENT_FORMATS:
            raise ValueError(f"unsupported target format {fmt!r}")
        if mode not in ("replace", "append"):
            raise ValueError("mode must be 'replace' or 'append'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.mode = mode
        self.options = dict(options or {})

    # ------------------------------------------------------------ locations

    @property
    def is_document_store(self) -> bool:
        return self.fmt in DOCUMENT_FORMATS

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ writing

    def _writer(self, df: DataFrame):
        return df.write.format(self.fmt).options(**self.options)

    def write_batches(
        self,
        name: str,
        df: DataFrame,
        empty_batches: Iterable[dt.date] = (),
        key: Iterable[str] | None = None,
        always_replace: bool = False,
    ) -> None:
        """Write a per-batch target; in replace mode only the batches present change.

        ``empty_batches`` lists batches the caller knows to have no rows in
        ``df`` this time; in replace mode their earlier rows are removed.
        ``always_replace`` replaces by batch even in append mode, for internal
        stores whose rows must never be counted twice.
        """
        if self.is_document_store:
            self._write_documents(name, df, key, always_replace or self.mode == "replace", empty_batches)
            return
        # Rows of a batch go to the same writer task unless the batch is large,
        # in which case adaptive execution splits it: few files per batch,
        # and no single task writes a batch holding a third of the data.
        balanced = df.hint("rebalance", "batch_date")
        w = self._writer(balanced).partitionBy("batch_date")
        if self.mode == "append" and not always_replace:
            w.mode("append").save(self.path(name))
            return
        w.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(self.path(name))
        empty = df.limit(0).drop("batch_date")
        for d in sorted(set(empty_batches)):
            # An empty dynamic overwrite leaves a partition as it was, so an
            # emptied batch that holds earlier rows is replaced through its
            # own partition folder.
            folder = f"{self.path(name)}/batch_date={d.isoformat()}"
            if self._exists(folder):
                self._writer(empty).mode("overwrite").save(folder)

    def replace_parts(self, name: str, df: DataFrame, part: str) -> None:
        """Write an internal table kept beside the targets, replacing the parts that df has.

        It lies in Parquet files below the root, also where the targets are documents.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part)
        writer.parquet(self.path(name))

    def read_parts(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Read an internal table back; a missing one is empty."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def _exists(self, path: str) -> bool:
        """Whether a folder may exist (a metadata call on the driver).

        Without a local SparkContext (Spark Connect) the answer is always yes,
        which only costs an overwrite that was not needed.
        """
        try:
            sc = self.spark.sparkContext
            hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        except Exception:
            return True
        return bool(fs.exists(hadoop_path))

    def write_whole(self, name: str, df: DataFrame, key: Iterable[str] | None = None) -> None:
        """Write a target that is replaced as a whole (or appended to)."""
        if self.is_document_store:
            self._write_documents(name, df, key, whole=self.mode == "replace")
            return
        self._writer(df).mode("overwrite" if self.mode == "replace" else "append").save(self.path(name))

    def _write_documents(
        self,
        name: str,
        df: DataFrame,
        key: Iterable[str] | None,
        by_batch: bool = False,
        empty_batches: Iterable[dt.date] = (),
        whole: bool = False,
    ) -> None:
        """Add documents, or replace those of the batches that df and empty_batches name."""
        docs = with_document_ids(df, key)
        if whole:
            self._writer(docs).option("collection", name).mode("overwrite").save()
            return
        if not by_batch:
            self._writer(docs).option("collection", name).mode("append").save()
            return
        self._upsert(name, docs)
        # One row per batch, and the stored documents of these batches alone.
        batches = [row["batch_date"] for row in df.select("batch_date").distinct().collect()]
        stored = self._documents(name, T.StructType([df.schema["batch_date"], T.StructField("_id", T.StringType())]))
        old = stored.where(F.col("batch_date").isin([*batches, *empty_batches])).join(docs.select("_id"), "_id", "left_anti")
        self._upsert(name, old.withColumn(RETIRED, F.lit(True)))

    def _upsert(self, name: str, docs: DataFrame) -> None:
        upsert = {"collection": name, "operationType": "replace", "idFieldList": "_id", "upsertDocument": "true"}
        self._writer(docs).options(**upsert).mode("append").save()

    def _documents(self, name: str, schema: T.StructType) -> DataFrame:
        """The documents of a collection that are not retired."""
        fields = T.StructType([*schema.fields, T.StructField(RETIRED, T.BooleanType())])
        found = self.spark.read.format(self.fmt).options(**self.options).option("collection", name).schema(fields).load()
        return found.where(~F.coalesce(F.col(RETIRED), F.lit(False))).select(*schema.fieldNames())

    # ------------------------------------------------------------ reading

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Read a target back with its declared schema; a missing target is empty."""
        if self.is_document_store:
            return self._documents(name, schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        try:
            df = reader.schema(schema).load(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], schema)
            raise
        return df.select(*schema.fieldNames())

    def batch_counts(self, name: str, schema: T.StructType, batches: Iterable[dt.date]) -> DataFrame:
        """Rows read back per batch for the given batches (0 where there are none)."""
        wanted = sorted(set(batches))
        scope = self.spark.createDataFrame([(d,) for d in wanted], "batch_date date")
        got = (
            self.read(name, schema)
            .where(F.col("batch_date").isin(wanted))
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        return scope.join(got, "batch_date", "left").select(
            F.lit(name).alias("output"),
            "batch_date",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )

    def whole_count(self, name: str, schema: T.StructType) -> DataFrame:
        """One summary row for a whole target: its row count read back."""
        return self.read(name, schema).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("output"), F.lit(None).cast("date").alias("batch_date"), "row_count"
        )

