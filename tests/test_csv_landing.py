"""Reading a landing folder of real CSV files with differing headers."""

import datetime as dt

from clinicflow.plans.pipeline import EncounterPipeline
from clinicflow.schema import RAW_ARCHIVE, ARCHIVE_SCHEMA
from clinicflow.sinks.targets import Targets
from clinicflow.sources import landing
from clinicflow.sources.csv_landing import scan_landing_folder


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_scan_binds_by_header_and_keeps_values(spark, tmp_path):
    root = tmp_path / "landing"
    # Made-up patients; notes carry commas, quotes and a line break on purpose.
    _write(root / "feed_000", "health_data_20240101.csv",
           "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date,notes\n"
           'P1, 41,M,T889,Gout ,2024-01-01,"said ""ouch"", twice"\n'
           'P2,,F,T889,Gout,2024-01-01,"line one\nline two"\n'
           "P3,52,F,T889,Gout,2024-01-01,\n")
    _write(root / "feed_001", "health_data_20240101.csv",
           "diagnosis_date,age,patient_id,gender,diagnosis_code,diagnosis_description\n"
           "2024-01-01,60,Q1,M,A100,Asthma\n")
    _write(root / "feed_000", "health_data_20240102.csv",
           "patient_id,age,diagnosis_code,diagnosis_description,diagnosis_date\n"
           "P4,33,A100,Asthma,2024-01-02\n")
    _write(root / "feed_000", "health_data_20240103.csv",
           "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date\n")
    _write(root / "feed_000", "health_data_20240101_resend.csv",
           "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date\n"
           "P1,41,M,T889,Gout,2024-01-01\n")
    _write(root / "feed_000", "health_data_20240101.csv.part",
           "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date\n"
           "P1,41,M,T889,Gout,2024-01-01\n")

    manifest, rows = scan_landing_folder(spark, str(root))
    assert manifest.count() == 6
    day1 = landing.read_daily_rows(manifest, rows, "20240101").collect()
    got = {r["patient_id"]: r for r in day1}
    assert set(got) == {"P1", "P2", "P3", "Q1"}
    assert got["P1"]["age"] == " 41" and got["P1"]["diagnosis_description"] == "Gout "
    assert got["P1"]["notes"] == 'said "ouch", twice'
    assert got["P2"]["notes"] == "line one\nline two" and got["P2"]["age"] is None
    assert got["P3"]["notes"] is None
    assert got["Q1"]["age"] == "60" and got["Q1"]["diagnosis_date"] == "2024-01-01" and got["Q1"]["notes"] is None
    assert landing.read_daily_rows(manifest, rows, "20240103").count() == 0
    assert landing.read_history_rows(manifest, rows).count() == 6

    targets = Targets(spark, str(tmp_path / "out"))
    p = EncounterPipeline(spark, manifest, rows, targets)
    summary = {(r["output"], r["batch_date"]): r["row_count"] for r in p.backfill().collect()}
    assert summary[(RAW_ARCHIVE, dt.date(2024, 1, 1))] == 4
    assert summary[("cleaning_report", dt.date(2024, 1, 2))] == 1
    assert summary[("senior_citizen_flag_data", dt.date(2024, 1, 2))] == 0
    assert targets.read(RAW_ARCHIVE, ARCHIVE_SCHEMA).count() == 5


def test_day_manifest_reads_only_its_files(spark, tmp_path):
    root = tmp_path / "landing"
    header = "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date\n"
    _write(root / "feed_000", "health_data_20240101.csv", header + "P1,40,M,A1,X,2024-01-01\n")
    _write(root / "feed_000", "health_data_20240102.csv", header + "P2,50,F,A1,X,2024-01-02\n")
    from clinicflow.sources.csv_landing import scan_manifest, scan_rows

    day = scan_manifest(spark, str(root), name_glob="health_data_20240102.csv")
    rows = scan_rows(spark, str(root), day, name_glob="health_data_20240102.csv")
    assert [r["patient_id"] for r in rows.collect()] == ["P2"]
    csv_inputs = [f for f in rows.inputFiles() if ".csv" in f]
    assert csv_inputs and all("20240102" in f for f in csv_inputs)


def test_headers_are_taken_apart_before_they_meet_the_rows(spark, tmp_path):
    feed = tmp_path / "feed_000"
    feed.mkdir()
    # Made-up patient.
    (feed / "health_data_20240101.csv").write_text("gender,other,patient_id\nF,x,P1\n", encoding="utf-8")
    rows = scan_landing_folder(spark, str(tmp_path))[1]
    (row,) = rows.select("patient_id", "gender", "age").collect()
    assert tuple(row) == ("P1", "F", None)
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in text[: text.index("Join")]
