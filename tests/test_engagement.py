"""Hand-built cases for the feed engagement reports, with dirty and missing values."""

import datetime as dt

import pytest

from pulseboard.operators import engagement

FEED = "user_id bigint, post_id bigint, action string, time timestamp, source string, os string, country string"


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def at(day, hour, minute=0):
    return dt.datetime(2024, 4, day, hour, minute)


def test_hourly_profile_counts_distinct_users_per_clock_hour(spark):
    # Monday 2024-04-15 from 10:00 to 12:00; the only row of 11:00 has no user, so that hour is empty.
    rows = [(1, 1, "view", at(15, 10, 5), "ads", "iOS", "Russia"),
            (1, 2, "View", at(15, 10, 50), "ads", "iOS", "Russia"),
            (2, 1, "like ", at(15, 10, 7), "ads", "iOS", "Russia"),
            (None, 1, "view", at(15, 11, 30), "ads", "iOS", "Russia"),
            (3, 1, "view", at(15, 12, 0), "ads", "iOS", "Russia")]
    got = {(r.weekday, r.hour): r for r in engagement.hourly_activity_profile(feed(spark, rows)).collect()}
    assert set(got) == {(1, 10), (1, 11), (1, 12)}
    ten, eleven = got[(1, 10)], got[(1, 11)]
    assert (ten.hours_observed, ten.min_users, ten.max_users, ten.avg_users) == (1, 2, 2, 2.0)
    assert (ten.avg_views, ten.avg_likes, ten.ctr_pct) == (2.0, 1.0, 50.0)
    assert (eleven.hours_observed, eleven.max_users, eleven.avg_views, eleven.ctr_pct) == (1, 0, 0.0, None)
    assert got[(1, 12)].avg_users == 1.0


def test_post_popularity_flags_a_post_pumped_by_one_account(spark):
    rows = ([(9, 1, "view", at(20, 12, i % 60), "ads", "iOS", "Russia") for i in range(8)]
            + [(1, 1, "view", at(20, 13), "ads", "iOS", "Russia"), (2, 1, "like", at(20, 13), "ads", "iOS", "Russia")]
            + [(u, 2, "view", at(20, 14), "ads", "iOS", "Russia") for u in range(1, 11)])
    got = {r.post_id: r for r in engagement.post_popularity(feed(spark, rows)).collect()}
    assert (got[1].views, got[1].likes, got[1].viewers, got[1].likers) == (9, 1, 2, 1)
    assert got[1].top_viewer_pct == pytest.approx(88.89)
    assert got[2].top_viewer_pct == pytest.approx(10.0)
    assert got[1].views_share_pct == pytest.approx(47.3684)
    assert got[2].views_share_pct == pytest.approx(52.6316)


def test_activity_tiers_use_views_per_active_day(spark):
    # Week of Monday 2024-04-15: user 1 views 12 times over 2 days (6 a day), user 2 once, user 3 likes only,
    # user 4 views 30 times on the Sunday.
    rows = ([(1, 1, "view", at(15, 9, i), "ads", "iOS", "Russia") for i in range(6)]
            + [(1, 1, "view", at(17, 9, i), "ads", "iOS", "Russia") for i in range(6)]
            + [(2, 1, "view", at(16, 9), "ads", "iOS", "Russia"), (3, 1, "like", at(16, 9), "ads", "iOS", "Russia")]
            + [(4, 1, "view", at(21, 9, i), "ads", "iOS", "Russia") for i in range(30)])
    got = {(str(r.week), r.tier): r for r in engagement.user_segments_by_activity(feed(spark, rows)).collect()}
    assert set(got) == {("2024-04-15", "light"), ("2024-04-15", "regular"), ("2024-04-15", "heavy")}
    assert got[("2024-04-15", "light")].users == 2 and got[("2024-04-15", "regular")].users == 1
    assert got[("2024-04-15", "light")].users_pct == pytest.approx(50.0)
    assert got[("2024-04-15", "regular")].views_share_pct == pytest.approx(100 * 12 / 43, abs=0.005)
    assert got[("2024-04-15", "heavy")].users == 1


def test_drop_breakdown_attributes_the_change(spark):
    # 2024-04-13 has organic users 1-4 and an ads user 5; 2024-04-20 loses two organic users.
    before = [(u, 1, "view", at(13, 10), "organic", "Android", "Russia ") for u in range(1, 5)]
    before += [(5, 1, "view", at(13, 11), "ads", None, "russia")]
    after = [(u, 1, "view", at(20, 10), "organic", "Android", "Russia") for u in range(1, 3)]
    after += [(5, 1, "view", at(20, 11), "ads", None, "Russia"), (6, 1, "view", at(19, 23, 59), "ads", "iOS", "X")]
    got = {(r.dimension, r.value): r for r in
           engagement.activity_drop_breakdown(feed(spark, before + after), dt.date(2024, 4, 20)).collect()}
    org = got[("source", "organic")]
    assert (org.users, org.users_before, org.change, org.change_pct) == (2, 4, -2, -50.0)
    assert org.share_of_change_pct == pytest.approx(100.0)
    assert got[("source", "ads")].change == 0
    assert (got[("os", "unknown")].users, got[("os", "unknown")].users_before) == (1, 1)
    assert got[("country", "russia")].users_before == 5
    assert ("country", "x") not in got


def test_message_reciprocity_counts_two_way_conversations(spark):
    m = lambda u, r, day: (u, r, dt.datetime(2024, 4, day, 12))
    rows = [m(1, 2, 20), m(2, 1, 20), m(1, 3, 20), m(1, 3, 20), m(3, 3, 20), m(4, None, 20), m(6, 5, 21)]
    df = spark.createDataFrame(rows, "user_id bigint, receiver_id bigint, time timestamp")
    got = {r.day.isoformat(): r for r in engagement.message_reciprocity(df).collect()}
    a, b = got["2024-04-20"], got["2024-04-21"]
    assert (a.messages, a.directed_pairs, a.conversations, a.reciprocated) == (6, 3, 2, 1)
    assert (a.reciprocity_pct, a.self_messages, a.no_recipient) == (50.0, 1, 1)
    assert (b.messages, b.directed_pairs, b.conversations, b.reciprocated, b.reciprocity_pct) == (1, 1, 1, 0, 0.0)


def test_survival_curve_censors_days_after_the_log(spark):
    d = lambda m, day: dt.datetime(2024, m, day, 12)
    r = lambda u, t, src: (u, 1, "view", t, src, "iOS", "Russia")
    rows = [r(1, d(3, 1), "ads"), r(1, d(3, 2), "ads"), r(1, d(3, 8), "ads"),
            r(2, d(3, 1), "organic"), r(2, d(3, 15), "organic"),
            r(3, d(3, 30), "ads"), r(3, d(3, 31), "ads"),
            # User 4 joined before the period; its last row sets the end of the log.
            r(4, d(2, 20), "ads"), r(4, d(3, 1), "ads"), r(4, d(4, 5), "ads")]
    got = {(x.segment, x.day_n): (x.cohort_users, x.retained_users, x.retention_pct) for x in
           engagement.source_survival_curve(feed(spark, rows), dt.date(2024, 3, 1), dt.date(2024, 3, 31)).collect()}
    # User 3's day 7 (April 6) is after the log's last day, so it leaves the day-7, 14 and 30 denominators.
    assert got[("ads", 1)] == (2, 2, 100.0)
    assert got[("ads", 7)] == (1, 1, 100.0)
    assert got[("ads", 14)] == (1, 0, 0.0) and got[("ads", 30)] == (1, 0, 0.0)
    assert got[("organic", 1)] == (1, 0, 0.0) and got[("organic", 14)] == (1, 1, 100.0)
