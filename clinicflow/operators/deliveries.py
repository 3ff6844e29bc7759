"""Deliveries that came after their batch had been published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parsing import delivered_file_date
from clinicflow.operators.quality import file_kind


def late_deliveries(manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Day files and re-deliveries that arrived after their batch date's first publication.

    A run published its date when it ended as succeeded.  ``recomputed_at`` is the end of the
    first such run that started once the file was there, or null if nobody has rerun the batch.
    The log has a few runs a date, so they meet the files through an ordinary join by date.
    """
    deliveries = manifest.select(
        "file_id",
        "source_file",
        delivered_file_date("source_file").alias("batch_date"),
        file_kind("source_file").alias("kind"),
        "arrived_at",
    ).where(F.col("kind").isin("day", "resend"))
    published = runs.where((F.col("status") == "succeeded") & F.col("finished_at").isNotNull())
    by_date = published.groupBy("batch_date").agg(
        F.min("finished_at").alias("first_published_at"),
        F.collect_list(F.struct("started_at", "finished_at")).alias("runs"),
    )
    later = F.filter("runs", lambda r: r["started_at"] >= F.col("arrived_at"))
    late = deliveries.join(by_date, "batch_date").where(F.col("arrived_at") > F.col("first_published_at"))
    return late.select(
        "file_id",
        "source_file",
        "batch_date",
        (F.col("kind") == "resend").alias("is_redelivery"),
        "arrived_at",
        "first_published_at",
        F.timestamp_diff("SECOND", F.col("first_published_at"), F.col("arrived_at")).alias("delay_seconds"),
        F.array_min(F.transform(later, lambda r: r["finished_at"])).alias("recomputed_at"),
    )
