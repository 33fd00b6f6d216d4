"""Plan checks: filters reach the scan, only needed columns are read, no Python in the plans."""

import datetime as dt

import pytest

from pulseboard.plans import standard


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_parquet_scan(spark, sf001):
    text = plan(standard.feed_user_activity(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text
    assert "LessThan(time," in text


def test_first_seen_reads_two_columns(spark, sf001):
    text = plan(standard.first_seen(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp>" in text


def test_kpis_read_whole_history_for_first_seen_only(spark, sf001):
    text = plan(standard.feed_daily_kpis(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp>" in text


@pytest.mark.parametrize("name", ["feed_daily_kpis", "cohort_retention", "bucket_metrics", "rfm_segmentation_run",
                                  "mann_whitney", "bootstrap_mean", "aa_test", "experiment_scorecard",
                                  "describe_exact", "decile_bootstrap", "event_log_quality"])
def test_no_python_evaluation_in_plans(spark, sf001, name):
    fn = getattr(standard, name)
    df = fn(spark, sf001)
    text = plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_values_limits_per_partition_before_the_shuffle(spark, sf001):
    df = standard.top_values(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_bootstrap_shuffles_partial_sums_only(spark, sf001):
    text = plan(standard.bootstrap_mean(spark, sf001, reps=100))
    assert "Generate explode" in text
    assert "partial_sum" in text


@pytest.mark.parametrize("name", ["density", "histogram", "smoothed_ratio", "exact_sample", "mann_whitney"])
def test_group_keyed_joins_are_broadcast(spark, sf001, name):
    # These attach one row per arm or group to the data; a shuffled join on that key would put a
    # whole group in one task.
    df = getattr(standard, name)(spark, sf001)
    df.collect()
    text = plan(df)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
