"""The edge batch through every cleaning step and report."""

import datetime as dt

import pytest

from clinicflow.operators import quality, reports
from clinicflow.plans import queries
from landing_builder import EDGE_ROWS, row, write_landing

D = dt.date(2023, 8, 1)


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_landing(spark, folder, [{"name": "health_data_20230801.csv", "rows": EDGE_ROWS}])


def test_duplicate_groups_count_groups_not_rows(spark, edge):
    assert queries.count_duplicate_groups(spark, edge).collect()[0]["duplicate_records"] == 1
    assert queries.count_duplicate_groups(spark, edge, min_copies=2).collect()[0]["duplicate_records"] == 2


def test_null_profile_is_taken_after_typing(spark, edge):
    r = queries.profile_nulls(spark, edge).collect()[0].asDict()
    assert r == {"batch_date": D, "patient_id": 1, "age": 2, "gender": 1, "diagnosis_code": 1, "diagnosis_description": 1, "diagnosis_date": 1}


def test_drop_missing_ids_keeps_repeats(spark, edge):
    assert queries.drop_missing_ids(spark, edge).count() == 12


def test_median_age_is_exact_and_truncated(spark, edge):
    r = queries.impute_median_age(spark, edge).collect()[0]
    assert (r["median_age"], r["fill_age"], r["filled_rows"]) == (50.5, 50, 2)
    clean = {x["patient_id"]: x["age"] for x in queries.clean_encounters(spark, edge).collect()}
    assert clean["E4"] == 50 and clean["E5"] == 50


def test_latest_date_ignores_rows_without_id(spark, edge):
    r = queries.impute_latest_date(spark, edge).collect()[0]
    assert (r["latest_date"], r["filled_rows"]) == (dt.date(2023, 8, 6), 1)
    clean = {x["patient_id"]: x["diagnosis_date"] for x in queries.clean_encounters(spark, edge).collect()}
    assert clean["E5"] == dt.date(2023, 8, 6)


def test_gender_ratio_null_without_both_genders(spark, edge):
    got = {r["diagnosis_code"]: r["ratio"] for r in queries.disease_gender_ratio(spark, edge).collect()}
    assert got == {"D123": 0.67, "H234": None, "C345": None, None: None}


def test_disease_frequency_keeps_the_null_group(spark, edge):
    got = [(r["disease"], r["count"]) for r in queries.disease_frequency(spark, edge).collect()]
    assert got == [("Diabetes", 6), ("High Blood Pressure", 3), ("Cancer", 2), (None, 1)]


def test_top_diseases_cuts_at_k(spark, edge):
    got = [(r["rank"], r["disease"]) for r in queries.top_diseases(spark, edge).orderBy("rank").collect()]
    assert got == [(1, "Diabetes"), (2, "High Blood Pressure"), (3, "Cancer")]


def test_age_bands(spark, edge):
    rows = queries.age_bands(spark, edge).groupBy("age_group").count().collect()
    assert {r["age_group"]: r["count"] for r in rows} == {"minors": 1, "30-40": 3, "41-50": 3, "51-60": 3, "61-70": 1, "70+": 1}


def test_senior_flag_is_not_a_filter(spark, edge):
    flags = [r["senior_citizen_flag"] for r in queries.senior_flag(spark, edge).collect()]
    assert flags.count("Y") == 5 and flags.count("N") == 7
    ages = [r["age"] for r in queries.senior_flag(spark, edge).collect()]
    assert ages == sorted(ages, reverse=True)


def test_weekday_trend_uses_uncleaned_rows(spark, edge):
    rows = queries.weekday_trend(spark, edge).collect()
    got = {(r["diagnosis_description"], r["dayofweek"]): r["count"] for r in rows}
    assert sum(got.values()) == 13 and len(got) == 9
    assert got[("Diabetes", None)] == 1 and got[("Diabetes", 1)] == 1 and got[("Cancer", 4)] == 1


def test_cleaning_report_nested(spark, edge):
    r = queries.cleaning_report(spark, edge).collect()[0]
    assert r["missing_columns"] == [] and r["duplicate_records"] == 1
    assert r["columns_with_null_count"].asDict() == {"patient_id": 1, "age": 2, "gender": 1, "diagnosis_code": 1, "diagnosis_description": 1, "diagnosis_date": 1}


def test_cleaning_is_idempotent(spark, edge):
    once = queries.clean_encounters(spark, edge)
    twice = quality.clean_encounters(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_report_counts_sum_to_clean_rows(spark, edge):
    clean = queries.clean_encounters(spark, edge)
    n = clean.count()
    assert sum(r["count"] for r in reports.disease_frequency(clean).collect()) == n
    assert sum(r["count"] for r in reports.age_band_counts(clean).collect()) == n


def test_missing_columns_raise_naming_all():
    with pytest.raises(quality.MissingColumnsError, match="age, gender"):
        quality.require_columns(["patient_id", "diagnosis_code", "diagnosis_description", "diagnosis_date"])


def test_all_null_ages_and_dates_stay_null(spark, tmp_path):
    rows = [row(f"N{i}", None if i % 2 else "unknown", "M", "D1", "X", None if i % 2 else "2024-02-30") for i in range(4)]
    tables = write_landing(spark, str(tmp_path / "nulls"), [{"name": "health_data_20230801.csv", "rows": rows}])
    med = queries.impute_median_age(spark, tables).collect()[0]
    assert (med["median_age"], med["fill_age"], med["filled_rows"]) == (None, None, 0)
    latest = queries.impute_latest_date(spark, tables).collect()[0]
    assert (latest["latest_date"], latest["filled_rows"]) == (None, 0)
    clean = queries.clean_encounters(spark, tables).collect()
    assert len(clean) == 4 and all(r["age"] is None and r["diagnosis_date"] is None for r in clean)
    assert {r["age_group"] for r in queries.age_bands(spark, tables).collect()} == {"minors"}


def test_ratio_without_women_and_a_tie_at_the_cut(spark, tmp_path):
    rows = (
        [row(f"A{i}", "40", "M", "D1", "Alpha", "2023-08-01") for i in range(3)]
        + [row(f"B{i}", "40", "M", "D2", "Beta", "2023-08-01") for i in range(2)]
        + [row(f"C{i}", "40", "M", "D3", "Gamma", "2023-08-01") for i in range(2)]
        + [row(f"D{i}", "40", "M", "D4", "Delta", "2023-08-01") for i in range(2)]
        + [row(f"M{i}", "40", "M", "D5", "Ratio", "2023-08-01") for i in range(23)]
        + [row(f"F{i}", "40", "F", "D5", "Ratio", "2023-08-01") for i in range(40)]
    )
    tables = write_landing(spark, str(tmp_path / "tie"), [{"name": "health_data_20230801.csv", "rows": rows}])
    ratios = {r["diagnosis_code"]: r["ratio"] for r in queries.disease_gender_ratio(spark, tables).collect()}
    assert ratios["D1"] is None and ratios["D5"] == 0.58
    top = sorted((r["rank"], r["disease"]) for r in queries.top_diseases(spark, tables).collect())
    assert top == [(1, "Ratio"), (2, "Alpha"), (3, "Beta")]


def test_decimal_age_truncates_and_counts(spark, tmp_path):
    rows = [row("X1", "41.7", "F", "D1", "X", "2023-08-01"), row("X2", "-3.9", "F", "D1", "X", "2023-08-01")]
    tables = write_landing(spark, str(tmp_path / "dec"), [{"name": "health_data_20230801.csv", "rows": rows}])
    assert sorted(r["age"] for r in queries.cast_to_schema(spark, tables).collect()) == [-3, 41]
