"""Five clean sample days and the report values their tallies must give.

Each day has 100 rows, built from tallies: male/female counts per disease per
day and, for the first day, counts per age band and disease plus the ages at
the top of the senior list.  Patients are made up; only the tallies matter.
"""

import datetime as dt
from collections import Counter

import pytest

from clinicflow.plans import queries
from landing_builder import row, write_landing

DISEASES = {"Cancer": "C345", "Diabetes": "D123", "High Blood Pressure": "H234"}
# Day -> disease -> (men, women).
TALLIES = {
    "20230801": {"Cancer": (14, 12), "Diabetes": (14, 21), "High Blood Pressure": (23, 16)},
    "20230802": {"Cancer": (16, 19), "Diabetes": (14, 15), "High Blood Pressure": (16, 20)},
    "20230803": {"Cancer": (19, 17), "Diabetes": (15, 22), "High Blood Pressure": (16, 11)},
    "20230804": {"Cancer": (19, 27), "Diabetes": (12, 16), "High Blood Pressure": (11, 15)},
    "20230805": {"Cancer": (18, 11), "Diabetes": (29, 13), "High Blood Pressure": (15, 14)},
}
# First day: ages per band in ascending order, and band counts per disease.
BAND_AGES = {
    "30-40": [30] * 3 + [31] * 3 + [32] * 3 + [33] * 3 + [34] * 3 + [35] * 3 + [36] * 2 + [37] * 2 + [38] * 2 + [39] * 2 + [40] * 2,
    "41-50": [41] * 4 + [42] * 4 + [43] * 4 + [44] * 4 + [45] * 3 + [46] * 2 + [47] + [48] * 3 + [49] * 3 + [50] * 3,
    "51-60": [51] * 2 + [52] * 2 + [53] * 3 + [54] * 2 + [55] * 2 + [56] * 2 + [57] * 2 + [58] * 2 + [59] * 2 + [60] * 2,
    "61-70": [61] * 2 + [62] + [63] * 3 + [64] * 3 + [65] * 3 + [66] * 4 + [67] * 2 + [69] + [70],
}
BAND_COUNTS = {
    "30-40": {"Cancer": 8, "Diabetes": 9, "High Blood Pressure": 11},
    "41-50": {"Cancer": 7, "Diabetes": 11, "High Blood Pressure": 13},
    "51-60": {"Cancer": 6, "Diabetes": 6, "High Blood Pressure": 9},
    "61-70": {"Cancer": 5, "Diabetes": 9, "High Blood Pressure": 6},
}


def _day_rows(day: str, first_id: int) -> list[dict]:
    date = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    ages_by_disease = {d: [] for d in DISEASES}
    if day == "20230801":
        for band, ages in BAND_AGES.items():
            it = iter(ages)
            for disease, n in BAND_COUNTS[band].items():
                ages_by_disease[disease] += [next(it) for _ in range(n)]
    rows, pid = [], first_id
    for disease, (men, women) in TALLIES[day].items():
        ages = ages_by_disease[disease] or [45] * (men + women)
        for i, gender in enumerate(["M"] * men + ["F"] * women):
            rows.append(row(f"P{pid}", str(ages[i]), gender, DISEASES[disease], disease, date))
            pid += 1
    return rows


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory):
    files = [{"name": f"health_data_{day}.csv", "rows": _day_rows(day, 1 + 100 * i)} for i, day in enumerate(TALLIES)]
    return write_landing(spark, str(tmp_path_factory.mktemp("samples")), files)


def _first_day(df):
    return [r for r in df.collect() if r["batch_date"] == dt.date(2023, 8, 1)]


def test_cleaning_report_is_clean(spark, samples):
    r = _first_day(queries.cleaning_report(spark, samples))[0]
    assert r["missing_columns"] == [] and r["duplicate_records"] == 0
    assert set(r["columns_with_null_count"].asDict().values()) == {0}


def test_median_age(spark, samples):
    assert _first_day(queries.impute_median_age(spark, samples))[0]["median_age"] == 47.5


def test_gender_ratio(spark, samples):
    got = {r["diagnosis_code"]: r["ratio"] for r in _first_day(queries.disease_gender_ratio(spark, samples))}
    assert got == {"C345": 1.17, "D123": 0.67, "H234": 1.44}


def test_most_common_diseases(spark, samples):
    got = [(r["disease"], r["count"]) for r in _first_day(queries.disease_frequency(spark, samples))]
    assert got == [("High Blood Pressure", 39), ("Diabetes", 35), ("Cancer", 26)]
    top = [(r["rank"], r["disease"]) for r in _first_day(queries.top_diseases(spark, samples))]
    assert sorted(top) == [(1, "High Blood Pressure"), (2, "Diabetes"), (3, "Cancer")]


def test_age_categories(spark, samples):
    got = [r["count"] for r in _first_day(queries.age_band_counts(spark, samples))]
    assert got[:5] == [11, 9, 8, 13, 11]


def test_senior_flags(spark, samples):
    rows = _first_day(queries.senior_flag(spark, samples))
    assert [r["age"] for r in rows[:5]] == [70, 69, 67, 67, 66]
    assert all(r["senior_citizen_flag"] == "Y" for r in rows[:5])
    assert Counter(r["senior_citizen_flag"] for r in rows)["Y"] == 22


def test_weekday_trend_over_all_days(spark, samples):
    got = [(r["diagnosis_description"], r["dayofweek"], r["count"]) for r in queries.weekday_trend(spark, samples).collect()]
    assert got[:5] == [
        ("Cancer", 6, 46),
        ("Diabetes", 7, 42),
        ("High Blood Pressure", 3, 39),
        ("Diabetes", 5, 37),
        ("High Blood Pressure", 4, 36),
    ]
