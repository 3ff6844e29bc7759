"""Physical plans: built-in expressions only, no shuffle of rows by batch, pruned scans."""

import pytest

from clinicflow.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["cast_to_schema", "clean_encounters", "cleaning_report", "disease_gender_ratio", "age_band_counts",
     "senior_flag", "weekday_trend", "infer_column_types", "top_diseases"],
)
def test_no_python_evaluation(spark, smallest, name):
    text = plan(getattr(queries, name)(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_clean_rows_are_not_shuffled(spark, smallest):
    df = queries.clean_encounters(spark, smallest)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # Per-batch statistics are broadcast back; the rows only go through a broadcast join.
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_top_k_limits_before_the_shuffle(spark, smallest):
    text = plan(queries.top_diseases(spark, smallest))
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark, smallest):
    text = plan(queries.disease_gender_ratio(spark, smallest))
    assert "notes" not in text


def test_daily_read_filters_the_rows_scan(spark, smallest):
    df = queries.read_daily_file(spark, smallest)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_id" in text and "LessThanOrEqual(file_id" in text


@pytest.mark.parametrize("name", ["count_duplicate_groups", "cleaning_report", "illness_episodes"])
def test_nearly_unique_rows_are_dealt_out_before_they_are_grouped(spark, odd, name):
    text = plan(getattr(queries, name)(spark, odd))
    rows_side = text[text.index("REBALANCE_PARTITIONS_BY_COL"):]
    assert "patient_id" in rows_side
    assert "HashAggregate(keys=[batch_date" not in rows_side and "HashAggregate(keys=[patient_id" not in rows_side
