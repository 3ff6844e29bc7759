"""Watches a landing folder of CSV files and keeps all targets current.

The stream lists the folder itself; its checkpoint remembers each file, so every
file is taken once across stops and restarts, however late it arrives.  Per
micro-batch:

1. the new files go into the register with their header and record count;
2. the batch dates of new day files are processed again over all their day files
   registered so far: raw archive, cleaning report, reports and weekday counts.

Both steps replace what an interrupted attempt left behind, so repeating a
micro-batch changes nothing.  Re-deliveries are only registered, and interrupted
uploads (``.csv.part``) are not listed at all.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicflow.functions.parsing import day_file_date, delivered_file_date
from clinicflow.plans.pipeline import EncounterPipeline
from clinicflow.sinks.targets import Targets
from clinicflow.sources.csv_landing import LISTING_SCHEMA, describe_files, listed, literal_path, scan_rows

REGISTER = "landing_register"
REGISTER_SCHEMA = (
    "file_id bigint, source_file string, path string, batch_date date, header string, row_count bigint, "
    "is_day_file boolean, epoch bigint"
)

# The file listing forgets files of this age; late ones must not be ignored.
NEVER = "36500d"


class LandingFolderIngest:
    """Feeds the CSV files of a folder into the encounter jobs as they arrive."""

    def __init__(self, spark: SparkSession, folder: str, targets: Targets):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.literal_folder = literal_path(self.folder)
        self.targets = targets

    def files(self, files_per_trigger: int | None = None) -> DataFrame:
        """The stream of arriving files, oldest first.

        A micro-batch takes all files that wait, so that a backlog refreshes each batch
        date once.  ``files_per_trigger`` makes them smaller: feeds deliver files for the
        same dates, which are then refreshed again and again.
        """
        reader = self.spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
        return listed(
            reader.option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", NEVER)
            .load(self.literal_folder)
        )

    def registered(self) -> DataFrame:
        """Every file taken so far, with the place and epoch it was registered in."""
        return self.targets.read_parts(REGISTER, REGISTER_SCHEMA)

    def register(self) -> DataFrame:
        """One row per file taken; source_file is its path below the folder."""
        root = re.sub(r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", self.folder)
        below = F.expr("substr(path, locate(root, path) + length(root))")
        return (
            self.registered()
            .withColumn("root", F.lit(root))
            .select(below.alias("source_file"), "batch_date", "header", "row_count", "is_day_file")
        )

    def process(self, listing: DataFrame, epoch_id: int) -> None:
        """Register one micro-batch of files and refresh the batch dates they belong to."""
        files = describe_files(listing).persist()
        try:
            new = files.withColumn("batch_date", delivered_file_date("source_file")).withColumn(
                "is_day_file", day_file_date("source_file").isNotNull()
            )
            taken = new.select("path", F.when(F.col("is_day_file"), F.col("batch_date")).alias("day")).collect()
            if not taken:
                return
            counts = self._rows([row["path"] for row in taken], files).groupBy("file_id").agg(F.count("*").alias("row_count"))
            records = new.join(counts, "file_id", "left").withColumns(
                {"row_count": F.coalesce("row_count", F.lit(0)), "epoch": F.lit(epoch_id).cast("bigint")}
            )
            columns = [c.split()[0] for c in REGISTER_SCHEMA.split(", ")]
            self.targets.replace_parts(REGISTER, records.select(*columns), "epoch")
        finally:
            files.unpersist()
        self.refresh(sorted({row["day"] for row in taken if row["day"]}))

    def refresh(self, batch_dates: list) -> None:
        """Process batch dates again over all their registered day files."""
        if not batch_dates:
            return
        files = self.registered().where(F.col("is_day_file") & F.col("batch_date").isin(batch_dates)).persist()
        try:
            rows = self._rows([row["path"] for row in files.select("path").collect()], files)
            EncounterPipeline(self.spark, files, rows, self.targets).run_scope(batch_dates)
        finally:
            files.unpersist()

    def _rows(self, paths: list[str], files: DataFrame) -> DataFrame:
        return scan_rows(self.spark, [literal_path(path) for path in paths], files)

    def start(
        self, checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None
    ) -> StreamingQuery:
        """Start watching; with ``available_now`` it stops once caught up."""
        writer = self.files(files_per_trigger).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
