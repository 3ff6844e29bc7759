"""Build small landing tables (manifest + rows) for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clinicflow.schema import MANDATORY_COLUMNS, TEXT_COLUMNS

FULL_HEADER = ",".join(MANDATORY_COLUMNS)


def write_landing(spark: SparkSession, folder: str, files: list[dict], marker: tuple[str, str] = ("/landing/", "20230801")) -> str:
    """files: dicts with name, rows (list of dicts by column name), optional header, feed, arrived."""
    manifest, rows = [], []
    for i, f in enumerate(files, start=1):
        header = f.get("header", FULL_HEADER)
        feed = f.get("feed", "feed_000")
        arrived = f.get("arrived", dt.datetime(2023, 8, 1) + dt.timedelta(hours=i))
        manifest.append((i, f"/landing/{feed}/{f['name']}", arrived, header))
        names = header.split(",")
        for r in f["rows"]:
            rows.append((i, *[r.get(c) if c in names else None for c in TEXT_COLUMNS]))
    spark.createDataFrame(manifest, "file_id bigint, source_file string, arrived_at timestamp, header string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")
    schema = "file_id bigint, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/encounter_rows.parquet")
    spark.createDataFrame([marker], "file_path string, file_date string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/ingest_marker.parquet")
    return folder


def row(pid, age, gender, code, desc, date, notes=None) -> dict:
    return {
        "patient_id": pid,
        "age": age,
        "gender": gender,
        "diagnosis_code": code,
        "diagnosis_description": desc,
        "diagnosis_date": date,
        "notes": notes,
    }


# The edge batch: every cleaning branch in 13 lines (made-up patients).
EDGE_ROWS = [
    row("E1", "29", "M", "D123", "Diabetes", "2023-08-01"),
    row("E2", "30", "F", "D123", "Diabetes", "2023-08-01"),
    row("E2", "30", "F", "D123", "Diabetes", "2023-08-01"),
    row("E3", "60", "M", "H234", "High Blood Pressure", "2023-08-02"),
    row("E3", "60", "M", "H234", "High Blood Pressure", "2023-08-02"),
    row("E3", "60", "M", "H234", "High Blood Pressure", "2023-08-02"),
    row("E4", None, "F", "C345", "Cancer", "2023-08-03"),
    row("E5", "unknown", "M", "D123", "Diabetes", None),
    row("E6", "71", "U", "D123", "Diabetes", "2023-08-06"),
    row("E7", "41", None, "C345", "Cancer", "2023-08-05"),
    row("E8", "40", "F", None, None, "2023-08-04"),
    row("E9", "70", "F", "D123", "Diabetes", "2023-08-04"),
    row(None, "90", "M", "C345", "Cancer", "2023-08-09"),
]
