"""Targets in a document store: reruns replace, and vanished groups are no longer read."""

import datetime as dt
from collections import Counter
from concurrent.futures import Future

from clinicflow.plans import pipeline
from clinicflow.plans.pipeline import EncounterPipeline
from clinicflow.schema import BATCH_TARGETS, COMMON_DISEASES, REPORT_SCHEMAS, TREND_SCHEMA, WEEKDAY_TREND
from clinicflow.sinks.targets import Targets
from clinicflow.sources.landing import landing_tables
from compare import spark_rows
from document_store import DocumentStore
from landing_builder import EDGE_ROWS, write_landing


class InlinePool:
    """Runs each job at once: Spark finds data sources written in Python only from the session's own thread."""

    def __init__(self, max_workers):
        pass

    def __enter__(self):
        return self

    def __exit__(self, *error):
        return False

    def submit(self, function, *args):
        done = Future()
        done.set_result(function(*args))
        return done


def test_a_rerun_with_fewer_groups_leaves_no_old_document(spark, tmp_path):
    spark.dataSource.register(DocumentStore)
    targets = Targets(spark, str(tmp_path), fmt="mongodb", options={"connection.uri": str(tmp_path)})
    schema = REPORT_SCHEMAS[COMMON_DISEASES]
    one, two, three = (dt.date(2024, 1, day) for day in (1, 2, 3))
    key = ["batch_date", "disease"]
    first = [(one, "Gout", 3), (one, "Asthma", 2), (two, "Gout", 1), (three, "Gout", 9)]
    targets.write_batches(COMMON_DISEASES, spark.createDataFrame(first, schema), key=key)
    for _ in range(2):
        targets.write_batches(COMMON_DISEASES, spark.createDataFrame([(one, "Gout", 5)], schema), empty_batches=[two], key=key)
        assert sorted(map(tuple, targets.read(COMMON_DISEASES, schema).collect())) == [(one, "Gout", 5), (three, "Gout", 9)]
    # A group that comes back is readable again.
    targets.write_batches(COMMON_DISEASES, spark.createDataFrame([(two, "Gout", 4)], schema), key=key)
    assert targets.read(COMMON_DISEASES, schema).count() == 3


def test_a_backfill_into_documents_equals_one_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pipeline, "ThreadPoolExecutor", InlinePool)
    spark.dataSource.register(DocumentStore)
    rows = landing_tables(spark, write_landing(spark, str(tmp_path / "in"), [{"name": "health_data_20230801.csv", "rows": EDGE_ROWS}]))
    documents = Targets(spark, str(tmp_path / "d"), fmt="mongodb", options={"connection.uri": str(tmp_path / "d")})
    files = Targets(spark, str(tmp_path / "f"))
    EncounterPipeline(spark, *rows, documents).backfill()
    EncounterPipeline(spark, *rows, documents).backfill()
    EncounterPipeline(spark, *rows, files).backfill()
    for name, schema in [*((n, REPORT_SCHEMAS[n]) for n in BATCH_TARGETS), (WEEKDAY_TREND, TREND_SCHEMA)]:
        assert Counter(spark_rows(documents.read(name, schema))) == Counter(spark_rows(files.read(name, schema))), name
