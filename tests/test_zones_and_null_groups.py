"""Results don't depend on the process's time zone, and a null group is a group like any other."""

import datetime as dt
import time

import pytest
from pulseboard.functions.times import as_timestamp
from pulseboard.operators.common import day_range
from pulseboard.plans import jobs


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_a_day_is_a_utc_day_in_every_zone(spark, monkeypatch, zone):
    times = spark.sql("SELECT explode(sequence(timestamp'2024-04-01 00:30:00', timestamp'2024-04-03 23:30:00', interval 1 hour)) AS time")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        found = times.where(day_range("time", "2024-04-02", "2024-04-02")).selectExpr(
            "count(*)", "cast(min(time) AS string)", "cast(max(time) AS string)").first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(found) == (24, "2024-04-02 00:30:00", "2024-04-02 23:30:00")


def test_a_stated_offset_is_converted():
    assert as_timestamp("2024-04-02T20:15:00+03:00") == dt.datetime(2024, 4, 2, 17, 15)
    assert as_timestamp("2024-04-02T20:15:00Z") == as_timestamp(dt.datetime(2024, 4, 2, 20, 15))


def test_rows_of_any_age_move_a_first_day(spark, scratch):
    # Made-up log: rows of 1 and 3 April arrive after the table reached 10 April.
    at = lambda day: dt.datetime(2024, 4, day, 12, tzinfo=dt.timezone.utc)
    log = lambda rows: spark.createDataFrame(rows, "user_id bigint, time timestamp")
    place, early = f"{scratch}/first", [(1, at(8)), (2, at(10))]
    jobs.update_first_seen_store(spark, log(early), place, "2024-04-10")
    late = log([*early, (1, at(3)), (3, at(1)), (3, at(11))])
    wanted = {1: dt.date(2024, 4, 3), 2: dt.date(2024, 4, 10), 3: dt.date(2024, 4, 1)}
    for day in ("2024-04-11", "2024-04-09", "2024-04-11"):
        assert {r["user_id"]: r["first_day"] for r in jobs.update_first_seen_store(spark, late, place, day).collect()} == wanted
