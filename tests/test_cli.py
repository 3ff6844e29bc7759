import datetime as dt

import pytest

from clinicflow.__main__ import parse_args, run
from clinicflow.schema import RAW_ARCHIVE
from landing_builder import EDGE_ROWS, write_landing


def test_cli_daily_then_resume(spark, tmp_path):
    tables = write_landing(
        spark,
        str(tmp_path / "tables"),
        [
            {"name": "health_data_20230801.csv", "rows": EDGE_ROWS},
            {"name": "health_data_20230803.csv", "rows": EDGE_ROWS[:4]},
        ],
    )
    targets = str(tmp_path / "targets")
    daily = run(spark, parse_args(["daily", "--tables", tables, "--targets", targets])).collect()
    assert {r["batch_date"] for r in daily if r["batch_date"]} == {dt.date(2023, 8, 1)}
    resumed = run(spark, parse_args(["resume", "--tables", tables, "--targets", targets])).collect()
    assert {r["batch_date"] for r in resumed if r["batch_date"]} == {dt.date(2023, 8, 3)}


def test_cli_reprocess_needs_a_date():
    with pytest.raises(SystemExit):
        parse_args(["reprocess", "--tables", "t", "--targets", "o"])


def test_cli_runs_on_a_folder_of_csv_files(spark, tmp_path):
    header = "patient_id,age,gender,diagnosis_code,diagnosis_description,diagnosis_date\n"
    for feed in ("feed_01", "feed 02", "feed%2003"):  # made-up patients
        folder = tmp_path / "landing" / feed
        folder.mkdir(parents=True)
        for day in ("01", "02"):
            (folder / f"health_data_202401{day}.csv").write_text(f"{header}P{day},40,M,A1,Gout,2024-01-{day}\n")
    source = ["--landing", str(tmp_path / "landing"), "--targets", str(tmp_path / "out")]
    daily = run(spark, parse_args(["daily", *source])).collect()
    assert {(r["batch_date"], r["row_count"]) for r in daily if r["output"] == RAW_ARCHIVE} == {(dt.date(2024, 1, 1), 3)}
    whole = run(spark, parse_args(["backfill", *source])).collect()
    assert [r["row_count"] for r in whole if r["output"] == RAW_ARCHIVE] == [3, 3]
