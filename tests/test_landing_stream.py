"""A watched folder of CSV files: restarts, late files, repeated micro-batches."""

import datetime as dt
import os
from collections import Counter

from clinicflow.plans.pipeline import EncounterPipeline
from clinicflow.schema import ARCHIVE_SCHEMA, RAW_ARCHIVE, REPORT_SCHEMAS, TREND_SCHEMA, WEEKDAY_TREND
from clinicflow.sinks.targets import Targets
from clinicflow.sources.csv_landing import first_line, listed, scan_landing_folder
from clinicflow.streaming.folder import LandingFolderIngest
from compare import spark_rows
from landing_builder import FULL_HEADER

OLD = dt.datetime(2024, 1, 1).timestamp()


def _deliver(root, name, lines, header=FULL_HEADER, age_days=0):
    """Put a finished file into the folder, dated by its arrival."""
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    os.utime(path, (OLD - age_days * 86_400,) * 2)


def test_stopped_and_late_deliveries_end_like_one_backfill(spark, tmp_path):
    # Made-up patients.
    root, out = tmp_path / "land %20[ing]", tmp_path / "stream"
    _deliver(root, "feed_000/health_data_20240101.csv", ["P1,40,M,A1,Asthma,2024-01-01", 'P2,,F,A1,"As\nthma",2024-01-01'])
    _deliver(root, "feed_000/health_data_20240105.csv", [])
    _deliver(root, "feed_000/health_data_20240106.csv.part", ["P1,40,M,A1,Asthma,2024-01-01"])
    folder = root.as_posix()
    ingest = LandingFolderIngest(spark, folder, Targets(spark, str(out)))
    ingest.start(str(tmp_path / "checkpoint")).awaitTermination()
    # The second run finds a late file for the first date, a re-delivery, and a broken header.
    _deliver(root, "feed_001/health_data_20240101.csv", ["A1,P3,60,M,Asthma,2024-01-01"], "diagnosis_code,patient_id,age,gender,diagnosis_description,diagnosis_date", 90)
    _deliver(root, "feed_000/health_data_20240101_resend.csv", ["P1,40,M,A1,Asthma,2024-01-01"])
    _deliver(root, "feed_000/health_data_20240102.csv", ["P4,33,A1,Asthma,2024-01-02"], "patient_id,age,diagnosis_code,diagnosis_description,diagnosis_date")
    restarted = LandingFolderIngest(spark, folder, Targets(spark, str(out)))
    restarted.start(str(tmp_path / "checkpoint"), files_per_trigger=2).awaitTermination()

    day = dt.date(2024, 1, 1)
    assert {tuple(r)[:2] + tuple(r)[3:] for r in restarted.register().collect()} == {
        ("/feed_000/health_data_20240101.csv", day, 2, True),
        ("/feed_001/health_data_20240101.csv", day, 1, True),
        ("/feed_000/health_data_20240101_resend.csv", day, 1, False),
        ("/feed_000/health_data_20240102.csv", dt.date(2024, 1, 2), 1, True),
        ("/feed_000/health_data_20240105.csv", dt.date(2024, 1, 5), 0, True),
    }
    # A micro-batch that is repeated after a failure changes nothing.
    first = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{tmp_path}/land*/feed_000")
    restarted.process(listed(first.where("path like '%0101.csv' or path like '%0105.csv'")), 0)
    assert restarted.register().count() == 5

    batch = Targets(spark, str(tmp_path / "batch"))
    EncounterPipeline(spark, *scan_landing_folder(spark, restarted.literal_folder), batch).backfill()
    for name, schema in [*REPORT_SCHEMAS.items(), (RAW_ARCHIVE, ARCHIVE_SCHEMA), (WEEKDAY_TREND, TREND_SCHEMA)]:
        assert Counter(spark_rows(restarted.targets.read(name, schema))) == Counter(spark_rows(batch.read(name, schema))), name


def test_headers_are_read_without_the_rest_of_the_file(tmp_path):
    file = tmp_path / "a b%20.csv"
    file.write_bytes(b"one,two\r\n" + b"x" * 10_000)
    assert first_line(file.as_uri()) == "one,two"
    file.write_bytes(b"n" * 9_000)
    assert first_line(file.as_uri()) == "n" * 9_000
    file.write_bytes(b"")
    assert first_line(file.as_uri()) == ""


def test_a_backlog_is_taken_in_one_micro_batch(spark, tmp_path):
    root = tmp_path / "land"
    for i in range(1001):
        _deliver(root, f"feed_{i:04d}/health_data_20240101_resend.csv", [])
    ingest = LandingFolderIngest(spark, root.as_posix(), Targets(spark, str(tmp_path / "out")))
    ingest.start(str(tmp_path / "checkpoint")).awaitTermination()
    epochs = ingest.registered().groupBy("epoch").count().collect()
    assert [row["count"] for row in epochs] == [1001]
