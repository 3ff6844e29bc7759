"""The encounter history and follow-up queries, against reference SQL and written-out cases."""

import datetime as dt

import pytest

from clinicflow.operators import history
from clinicflow.plans import queries
from clinicflow.plans.history_sql import REFERENCE_SQL
from compare import diff, duck

HEADER = "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date"
ROW_SCHEMA = (
    "file_id long, patient_id string, age string, gender string, diagnosis_code string, "
    "diagnosis_description string, diagnosis_date string"
)
HISTORY_SCHEMA = (
    "batch_date date, patient_id string, age int, diagnosis_code string, diagnosis_description string, "
    "diagnosis_date date, reject_reason string"
)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert diff(getattr(queries, name)(spark, tables), duck(tables), REFERENCE_SQL[name]) is None


def test_latest_complete_file_wins_and_reasons(spark):
    t = dt.datetime(2024, 1, 2, 8)
    manifest = spark.createDataFrame(
        [
            (1, "/in/a/health_data_20240101.csv", t, HEADER),
            (2, "/in/a/health_data_20240101_resend.csv", t, HEADER),
            (3, "/in/a/health_data_20240101_resend.csv", t + dt.timedelta(days=1), "patient_id,age"),
        ],
        "file_id long, source_file string, arrived_at timestamp, header string",
    )
    catalog = spark.createDataFrame([("A1", "Ménière’s"), ("B2", "Gout")], "diagnosis_code string, diagnosis_description string")
    # Made-up rows: known by either text, contradictory, unknown, and without a patient.
    rows = spark.createDataFrame(
        [
            (1, "old", None, None, "A1", None, None),
            (2, " p1 ", "40", "M", None, "ménière's ", "2024-01-01"),
            (2, "p2", "x", "F", "b2 ", "what", None),
            (2, "p3", None, None, "A1", "Gout", None),
            (2, "p4", None, None, None, None, None),
            (2, " ", None, None, "A1", None, None),
        ],
        ROW_SCHEMA,
    )
    got = history.encounter_history(manifest, rows, catalog)
    columns = ("patient_id", "diagnosis_code", "diagnosis_description", "reject_reason")
    assert {tuple(r) for r in got.select(*columns).collect()} == {
        ("P1", "A1", "Ménière’s", None),
        ("P2", "B2", "Gout", None),
        ("P3", "A1", "Gout", "diagnosis"),
        ("P4", None, None, "diagnosis"),
        ("", "A1", None, "patient"),
    }


def accepted(spark, visits, last_batch):
    """Made-up accepted rows of one disease, and a rejected row that sets the latest batch date."""
    rows = [(dt.date(2024, 1, 1), p, 50, "A1", "Gout", d, None) for p, d in visits]
    return spark.createDataFrame(rows + [(last_batch, None, None, None, None, None, "patient")], HISTORY_SCHEMA)


def test_surge_needs_more_than_one_and_a_half_times_the_baseline(spark):
    start = dt.date(2024, 1, 1)
    dates = [start + dt.timedelta(days=7 * week) for week in range(4) for _ in range(2)]
    catalog = spark.createDataFrame([("A1", "Gout"), ("B2", "Asthma")], "diagnosis_code string, diagnosis_description string")
    as_of = start + dt.timedelta(days=34)
    for cases, surge in ((3, False), (4, True)):
        rows = accepted(spark, [("P0", d) for d in dates + [as_of] * cases], as_of)
        got = {tuple(r) for r in history.disease_surges(rows, catalog).collect()}
        assert got == {("A1", "Gout", as_of, cases, 2.0, surge), ("B2", "Asthma", as_of, 0, 0.0, False)}


def test_surges_of_a_short_history_are_empty(spark):
    rows = accepted(spark, [], dt.date(2024, 1, 20))
    catalog = spark.createDataFrame([("A1", "Gout")], "diagnosis_code string, diagnosis_description string")
    assert history.disease_surges(rows, catalog).collect() == []
    assert history.disease_surges(rows.limit(0), catalog).collect() == []


def test_returns_within_thirty_days(spark):
    day = dt.date(2024, 1, 1)
    visits = [("P1", day), ("P1", day), ("P1", day + dt.timedelta(days=30)), ("P2", day), ("P2", day + dt.timedelta(days=31)), ("P0", day)]
    got = history.return_visits(accepted(spark, visits, day + dt.timedelta(days=30))).collect()
    assert [tuple(r) for r in got] == [("A1", "Gout", 2, 1, 0.5)]
