"""Small hand-built cases with values worked out from the formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.numeric import round_half_even
from pulseboard.operators import activity, cohorts, experiments, kpis, profiles, rfm


def arms(spark, control, treatment, value="x"):
    rows = [("c", float(v)) for v in control] + [("t", float(v)) for v in treatment]
    return spark.createDataFrame(rows, f"arm string, {value} double")


def test_welch_matches_worked_values(spark):
    r = experiments.welch_t_test(arms(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "arm", "x", "c", "t").first()
    assert r.t == pytest.approx(-1.8973666, abs=1e-6)
    assert r.df == pytest.approx(5.8823529, abs=1e-6)
    assert r.p_value == pytest.approx(0.1075312, abs=1e-6)
    assert r.significant is False


def test_welch_is_null_for_tiny_or_constant_arms(spark):
    one = experiments.welch_t_test(arms(spark, [1.0], [2, 3]), "arm", "x", "c", "t").first()
    assert one.t is None and one.p_value is None
    flat = experiments.welch_t_test(arms(spark, [2, 2], [2, 2, 2]), "arm", "x", "c", "t").first()
    assert flat.p_value is None


def test_mann_whitney_and_superiority(spark):
    r = experiments.mann_whitney(arms(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "arm", "x", "c", "t").first()
    assert r.u == pytest.approx(5.0)
    assert r.z == pytest.approx(1.4711958, abs=1e-6)
    assert r.p_value == pytest.approx(0.1412382, abs=1e-6)
    assert r.p_superiority == pytest.approx(0.16)


def test_mann_whitney_all_tied_has_null_p(spark):
    r = experiments.mann_whitney(arms(spark, [3, 3], [3, 3, 3]), "arm", "x", "c", "t").first()
    assert r.p_value is None


def test_proportion_test(spark):
    rows = ([("c", True)] * 20 + [("c", False)] * 80 + [("t", True)] * 10 + [("t", False)] * 90)
    df = spark.createDataFrame(rows, "arm string, flag boolean")
    r = experiments.proportion_test(df, "arm", ["flag"], "c", "t").first()
    assert r.z == pytest.approx(1.9802951, abs=1e-6)
    assert r.p_value == pytest.approx(0.0476704, abs=1e-6)
    assert r.shifted_ci_low == pytest.approx(-15.879892, abs=1e-5)
    assert r.shifted_ci_high == pytest.approx(-4.120108, abs=1e-5)


def test_whole_elapsed_days(spark):
    lines = spark.createDataFrame(
        [("1", "X", "d", 1, dt.datetime(2010, 12, 1, 18, 0), 1.0, 7, "UK"),
         ("2", "X", "d", 1, dt.datetime(2010, 12, 2, 9, 0), 1.0, 8, "UK")],
        "invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp, "
        "price double, customer_id bigint, country string").withColumn("price", F.col("price").cast("decimal(18,4)"))
    feats = rfm.rfm_features(rfm.clean_transactions(lines, "2010-01-01", "2011-01-01"))
    got = {r.customer_id: r.recency_days for r in feats.collect()}
    # anchor = 2010-12-03 09:00; customer 7 bought 1 day 15 hours earlier
    assert got == {7: 1, 8: 1}


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (0.135,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 1.01, 2.5, 0.14]


def test_rfm_score_boundaries(spark):
    rows = [(1, 30, 11, "3000.0000"), (2, 31, 10, "2999.9900"), (3, 119, 5, "500.0100"), (4, 120, 4, "500.0000")]
    feats = spark.createDataFrame(rows, "customer_id bigint, recency_days int, frequency bigint, monetary string") \
        .withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
    got = {r.customer_id: r.rfm_code for r in rfm.rfm_scores(feats).collect()}
    assert got == {1: "333", 2: "222", 3: "222", 4: "111"}


def test_lifecycle_groups(spark):
    codes = ["111", "123", "133", "212", "231", "313", "321", "332", "333", "131", "132", "331"]
    df = spark.createDataFrame([(i, c, int(c[2])) for i, c in enumerate(codes)],
                               "customer_id bigint, rfm_code string, m_score int")
    got = {r.rfm_code: (r.lifecycle, r.low_spend) for r in rfm.rfm_lifecycle(df).collect()}
    assert got["111"] == ("churned", True) and got["123"] == ("lapsing", False)
    assert got["133"][0] == "lost_best" and got["212"][0] == "at_risk" and got["231"][0] == "at_risk"
    assert got["313"][0] == "new" and got["321"][0] == "loyal" and got["332"][0] == "loyal"
    assert got["333"][0] == "best"
    assert {got[c][0] for c in ("131", "132", "331")} == {"other"}


def test_smoothing_and_linearization(spark):
    units = spark.createDataFrame([(1, 1, 1, 10), (1, 2, 3, 10), (2, 3, 6, 20)],
                                  "exp_group int, user_id bigint, likes bigint, views bigint")
    sm = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ratio(units).collect()}
    assert sm[1] == pytest.approx(2 / 15) and sm[2] == pytest.approx(4 / 15) and sm[3] == pytest.approx(0.3)
    lin = {r.user_id: r.linearized for r in experiments.linearized_ratio(units, 1, 2).collect()}
    assert lin == pytest.approx({1: -1.0, 2: 1.0, 3: 2.0})


def _feed_rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, post_id bigint, action string, time timestamp, gender int, "
                                       "age int, os string, source string, country string, city string, exp_group int")


def _message_rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, receiver_id bigint, time timestamp, gender int, age int, "
                                       "os string, source string, country string, city string, exp_group int")


def test_mart_small_case(spark):
    t = dt.datetime(2024, 4, 20, 12)
    feed = _feed_rows(spark, [(1, 10, "view", t, 1, 25, "iOS", "ads", "Russia", None, 0),
                              (1, 10, " View", t, 1, 25, "iOS", "ads", "Russia", None, 0),
                              (1, 10, "like ", t, 1, 25, "iOS", "ads", "Russia", None, 0)])
    msgs = _message_rows(spark, [(1, 3, t, 1, 25, "iOS", "ads", "Russia", None, 0),
                                 (1, 3, t, 1, 25, "iOS", "ads", "Russia", None, 0),
                                 (2, 3, t, 0, 0, "iOS", "ads", "Russia", None, 0)])
    mart = {(r.dimension, r.dimension_value): r for r in activity.daily_dimension_mart(feed, msgs, "2024-04-20").collect()}
    ios = mart[("os", "iOS")]
    assert (ios.views, ios.likes, ios.messages_sent, ios.users_sent) == (2, 1, 3, 2)
    unknown = mart[("os", "unknown")]
    assert (unknown.messages_received, unknown.users_received, unknown.views) == (3, 2, 0)
    assert mart[("age", "25")].views == 2 and ("age", "unknown") in mart
    for dim in ("os", "gender", "age"):
        assert sum(r.messages_sent for k, r in mart.items() if k[0] == dim) == 3


def test_cohort_source_can_hold_both(spark):
    d0 = dt.datetime(2024, 4, 1, 9)
    feed = _feed_rows(spark, [(1, 1, "view", d0, 1, 20, "iOS", "ads", "Russia", None, 0),
                              (1, 1, "view", d0 + dt.timedelta(days=1), 1, 20, "iOS", "organic", "Russia", None, 0)])
    cells = cohorts.cohort_retention(feed, "2024-04-01", "2024-04-14").collect()
    assert len(cells) == 2
    assert all(r.max_ads == 1 and r.max_organic == 1 for r in cells)


def test_weekly_cohorts_against_cohort_and_last_week(spark):
    mon = dt.datetime(2024, 4, 1, 9)  # a Monday
    rows = []
    for user, weeks in (("A", [0, 1, 2]), ("B", [0, 2]), ("C", [0])):
        for w in weeks:
            rows.append((ord(user), 1, "view", mon + dt.timedelta(days=7 * w), 1, 20, "iOS", "ads", "R", None, 0))
    feed = _feed_rows(spark, rows)
    c4 = [(r.new_users, r.retained_users, r.churn_users)
          for r in cohorts.weekly_cohort_audience(feed).orderBy("week_start").collect()]
    assert c4 == [(3, 0, 0), (0, 1, 2), (0, 2, 1)]
    c5 = [(r.new_users, r.retained_users, r.churned_users)
          for r in cohorts.weekly_audience_flow(feed).orderBy("week_start").collect()]
    assert c5 == [(3, 0, 0), (0, 1, 2), (0, 1, 0)]


def test_sunday_belongs_to_the_week_before_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 7, 23, 59),), (dt.datetime(2024, 4, 8, 0, 0),)], "t timestamp")
    got = [r.w for r in df.select(F.trunc(F.to_date("t"), "week").alias("w")).collect()]
    assert got == [dt.date(2024, 4, 1), dt.date(2024, 4, 8)]


def test_stickiness_of_a_daily_user(spark):
    rows = [(1, 1, "view", dt.datetime(2024, 3, 22, 8) + dt.timedelta(days=i), 1, 20, "iOS", "ads", "R", None, 0)
            for i in range(30)]
    feed = _feed_rows(spark, rows)
    msgs = _message_rows(spark, [(5, 6, dt.datetime(2024, 4, 20, 8), 1, 20, "iOS", "ads", "R", None, 0)])
    got = {r.service: r for r in kpis.stickiness(feed, msgs, "2024-04-21").collect()}
    assert got["feed"].stickiness == 3.33 and got["feed"].dau_over_mau == 100.0


def test_service_overlap(spark):
    t = dt.datetime(2024, 4, 20, 8)
    feed = _feed_rows(spark, [(u, 1, "view", t, 1, 20, "iOS", "ads", "R", None, 0) for u in (1, 2, 3)])
    msgs = _message_rows(spark, [(u, 9, t, 1, 20, "iOS", "ads", "R", None, 0) for u in (3, 4)])
    r = kpis.service_overlap(kpis.service_user_days(feed, msgs, "2024-04-21")).first()
    assert (r.feed_only, r.messages_only, r.both) == (2, 1, 1)


def test_impute_capped_uses_the_median_of_uncapped_rows(spark):
    df = spark.createDataFrame([(1, 10), (2, 100), (3, 20), (4, 30)], "trial_id bigint, rounds bigint")
    got = [r.rounds_imputed for r in profiles.impute_capped(df, "rounds", 100).orderBy("trial_id").collect()]
    assert got == [10.0, 20.0, 20.0, 30.0]


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (0, 1, 2, 3, 4, 10)] + [(0, None)], "g int, x double")
    h = profiles.histogram(df, "x", ["g"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1]
    assert sum(r["count"] for r in h) == 6


def test_histogram_single_value_group(spark):
    df = spark.createDataFrame([(0, 4.0), (0, 4.0)], "g int, x double")
    h = profiles.histogram(df, "x", ["g"], bins=5).collect()
    assert sum(r["count"] for r in h) == 2


def test_duplicate_quantile_edges_leave_empty_bins(spark):
    from pulseboard.operators.bootstrap import quantile_bins
    rows = [("a", i, float(v)) for i, v in enumerate([0] * 6 + [1, 2, 3, 4])]
    df = spark.createDataFrame(rows, "arm string, id bigint, x double")
    bins = quantile_bins(df, "arm", "x").orderBy("bin").collect()
    assert len(bins) == 10
    assert sum(r.units for r in bins) == 10
    assert any(r.units == 0 for r in bins)


def test_normality_needs_eight_values(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(7)], "g string, x double")
    r = experiments.normality_test(df, "x", "g").first()
    assert r.k2 is None and r.p_value is None


def test_empty_input_gives_no_rows(spark):
    empty = _feed_rows(spark, [])
    assert cohorts.first_seen(empty).count() == 0
    assert kpis.feed_daily_kpis(empty, "2024-04-21").count() == 0
    assert activity.feed_user_activity(empty, "2024-04-20").count() == 0
