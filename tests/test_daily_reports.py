"""Sessions, retention lines and the column check on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.kpis import retention_change
from pulseboard.operators.sessions import session_report
from pulseboard.plans import jobs
from pulseboard.sources.tables import FEED_SCHEMA, SchemaMismatch, read_event_range


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "user_id long, time string").withColumn("time", F.to_timestamp("time"))


def test_sessions_end_after_a_longer_gap_and_count_on_their_first_day(spark):
    feed = _rows(spark, (1, "2024-04-19 10:00:00"), (1, "2024-04-19 10:30:00"), (1, "2024-04-19 11:15:01"), (3, None))
    messages = _rows(spark, (1, "2024-04-19 10:45:00"), (2, "2024-04-19 23:50:00"), (2, "2024-04-20 00:10:00"),
                     (2, "2024-04-20 00:10:00"), (2, "2024-04-20 09:00:00"))
    found = {r["day"].day: tuple(r)[1:] for r in session_report(feed, messages).collect()}
    assert found == {19: (3, 2, 1, 1, 1, 7, pytest.approx((45 + 0 + 20) / 3)), 20: (1, 1, 0, 1, 0, 1, 0.0)}
    assert session_report(feed.limit(0), messages.limit(0)).count() == 0


def _feed_with_returning_users(spark):
    day = lambda d: f"2024-04-{d:02} 12:00:00"
    return _rows(spark, *[(u, day(19)) for u in (1, 2, 3)], (1, day(20)), (2, day(20)), (2, day(20)), (4, day(12)),
                 (5, day(12)), (4, day(13)), (6, day(1)), (6, day(19)), (6, day(20)), (None, day(20)))


def test_retention_counts_new_users_of_the_day_before(spark):
    feed = _feed_with_returning_users(spark)
    row = retention_change(feed, "feed", dt.date(2024, 4, 20)).first()
    assert tuple(row) == ("feed", 66.67, 50.0, pytest.approx(33.34))
    assert tuple(retention_change(feed.limit(0), "messages", dt.date(2024, 4, 20)).first()) == ("messages", None, None, None)


def test_retention_report_replaces_its_lines(spark, scratch):
    feed = _feed_with_returning_users(spark)
    for _ in range(2):
        rows = jobs.retention_report_run(spark, feed, feed.limit(0), dt.date(2024, 4, 21), f"{scratch}/lines").collect()
    assert sorted((r["service"], r["value"]) for r in rows) == [("feed", 66.67), ("messages", None)]
    assert {r["line"] for r in rows} == {"day-1 retention, %: 66.67 (+33.34% w/w)", "day-1 retention, %: n/a (n/a w/w)"}


def test_one_differing_file_is_rejected(spark, scratch):
    row = spark.createDataFrame([(1, 2, "view", dt.datetime(2024, 4, 20, 12), *[None] * 7)], FEED_SCHEMA)
    whole, mixed = f"{scratch}/a log", f"{scratch}/mixed"
    for _ in range(2):
        row.write.mode("append").parquet(whole)
    assert read_event_range(spark, whole, dt.date(2024, 4, 20), dt.date(2024, 4, 21)).count() == 2
    for part in (row, row.drop("city"), row):
        part.write.mode("append").parquet(mixed)
    with pytest.raises(SchemaMismatch):
        read_event_range(spark, mixed, dt.date(2024, 4, 20), dt.date(2024, 4, 21))
