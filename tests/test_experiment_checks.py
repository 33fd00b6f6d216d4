"""Hand-worked cases of the split check, segment migration and bootstrap reports."""

import datetime as dt
from decimal import Decimal

import pytest

from pulseboard.operators import experiments, rfm
from pulseboard.plans import standard


def test_split_check_counts_users_once(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "a"), (4, "b"), (5, "b"), (6, "c"), (None, "a")],
                                 "user long, arm string")
    row = experiments.split_check(rows, "user", "arm", "a", "b").first()
    # Only in a: 1, 2, 3; only in b: 5; in both: 4.  z = (3 - 1) / sqrt(4) = 1.
    assert (row.control_users, row.treatment_users, row.both_users, row.both_pct) == (4, 2, 1, 20.0)
    assert row.split_p == pytest.approx(0.31731, abs=1e-5) and row.balanced
    empty = experiments.split_check(rows.limit(0), "user", "arm", "a", "b").first()
    assert tuple(empty) == (0, 0, 0, None, None, None)


def test_migration_counts_every_customer_once(spark):
    schema = "customer_id long, monetary decimal(38,4), last_purchase timestamp, frequency long, recency_days int"
    day = dt.datetime(2023, 5, 1)
    first = spark.createDataFrame([(1, Decimal(10), day, 1, 1), (2, Decimal(20), day, 1, 1)], schema)
    second = spark.createDataFrame([(2, Decimal(5), day, 1, 1), (3, Decimal(7), day, 1, 1)], schema)
    group = rfm.rfm_lifecycle(rfm.rfm_scores(first)).first().lifecycle
    assert {tuple(r) for r in rfm.segment_migration(first, second).collect()} == {
        (group, "absent", 1, Decimal(10), Decimal(0)), (group, group, 1, Decimal(20), Decimal(5)),
        ("absent", group, 1, Decimal(0), Decimal(7))}


def test_bootstrap_reports_are_centred(spark, sf001):
    rows = standard.experiment_bootstrap_run(spark, sf001, reps=400).collect()
    assert {r.metric for r in rows} == {"retention_1", "retention_7", "log_gamerounds", "ctr"}
    for r in rows:
        assert r.ci_low < r.mean_diff < r.ci_high and r.ci_low < r.effect < r.ci_high
        if r.metric == "ctr":  # a ratio of sums is biased where one account makes a third of the views
            continue
        assert abs(r.mean_diff - r.effect) < 0.3 * r.var_diff ** 0.5
    series = {r.series: r for r in standard.bootstrap_normality(spark, sf001, reps=400).collect()}
    assert set(series) == {"control", "variant", "difference"} and all(r.n == 400 for r in series.values())
