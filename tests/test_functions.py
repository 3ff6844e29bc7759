import datetime as dt

from pyspark.sql import functions as F

from clinicflow.functions import age_band, parse_age, parse_iso_date, ratio_half_up, senior_flag


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_age_truncates_and_rejects_junk(spark):
    values = ["41.7", "-3.9", " 63", "63 ", "+5", "1e2", "unknown", "NA", None, "", "99999999999", "41.", "0x10", "NaN", "12abc"]
    got = _one(spark, parse_age(F.col("v")), values)
    assert got == [41, -3, 63, 63, 5, 100, None, None, None, None, None, 41, None, None, None]


def test_parse_iso_date_needs_calendar_dates(spark):
    values = ["2024-03-05", "03/05/2024", "2024/03/05", "2024-02-30", "2024-13-01", "2024-2-03", " 2024-03-05", "2024-02-29", None]
    got = _one(spark, parse_iso_date(F.col("v")), values)
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_ratio_rounds_the_exact_quotient_half_up(spark):
    df = spark.createDataFrame([(7, 6), (23, 40), (2, 3), (1, 8), (5, None), (None, 5), (3, 0)], "m bigint, f bigint")
    got = [r[0] for r in df.select(ratio_half_up("m", "f")).collect()]
    assert got == [1.17, 0.58, 0.67, 0.13, None, None, None]


def test_age_band_edges(spark):
    ages = [29, 30, 40, 41, 50, 51, 60, 61, 70, 71, 120, -4, None]
    got = _one(spark, age_band("v"), ages, "v int")
    assert got == ["minors", "30-40", "30-40", "41-50", "41-50", "51-60", "51-60", "61-70", "61-70", "70+", "70+", "minors", "minors"]


def test_senior_flag_includes_sixty(spark):
    got = _one(spark, senior_flag("v"), [59, 60, 61, None], "v int")
    assert got == ["N", "Y", "Y", "N"]
