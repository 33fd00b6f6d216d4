"""User days: one result however the logs are cut into files and runs, and reports that equal those from the logs."""

import datetime as dt

from pyspark.sql import functions as F

from pulseboard.operators import kpis
from pulseboard.operators.user_days import both_user_days
from pulseboard.plans import loads, standard
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA


def _write(spark, schema, rows, folder):
    """One more log file of made-up rows; columns that are not given are null."""
    names = ("user_id", "time", "action", "source", "os", "country")
    table = spark.createDataFrame(rows, "user_id long, time timestamp, action string, source string, os string, country string")
    table.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_new_files_are_added_once_and_late_rows_correct_old_days(spark, scratch):
    at = lambda day, hour: dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)
    feed, messages, place = f"{scratch}/feed", f"{scratch}/messages", f"{scratch}/days"
    load = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in loads.user_day_load(spark, feed, messages, place).collect()}
    _write(spark, FEED_SCHEMA, [(1, at(2, 9), " View", "ads", "iOS", "Russia"), (1, at(2, 8), "like", "ads", None, "Cuba")], feed)
    _write(spark, MESSAGE_SCHEMA, [(1, at(2, 7), None, None, None, None)], messages)
    first = load()
    keys = {service: (service, 1, dt.date(2024, 4, 2)) for service in ("feed", "messages")}
    assert set(first) == set(keys.values())
    assert first[keys["feed"]][:3] == (1, 1, 0) and first[keys["feed"]][5:] == (["ads"], ["iOS"], ["Cuba", "Russia"])
    assert first[keys["messages"]][:3] == (0, 0, 1) and first[keys["messages"]][5:] == ([], [], [])
    assert load() == first
    # A late row of the same day, and a new day.
    _write(spark, FEED_SCHEMA, [(1, at(2, 6), "view", "organic", "iOS", "Russia"), (2, at(3, 1), "view", "ads", "iOS", "Peru")], feed)
    second = load()
    assert len(second) == 3 and second[keys["feed"]][:3] == (2, 1, 0)
    assert second[keys["feed"]][5:] == (["ads", "organic"], ["iOS"], ["Cuba", "Russia"])
    assert second[keys["feed"]][3] < first[keys["feed"]][3] and second[keys["feed"]][4] == first[keys["feed"]][4]
    # A load that was cut off before its list of files was written does not count.
    spark.read.parquet(f"{place}/days/load=0").write.partitionBy("day").parquet(f"{place}/days/load=2")
    assert load() == second
    whole = both_user_days(spark.read.parquet(feed), spark.read.parquet(messages))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in whole.collect()} == second


def test_kpis_from_user_days_equal_those_from_the_logs(spark, sf001):
    feed, messages, as_of = standard._feed(spark, sf001), standard._messages(spark, sf001), standard.AS_OF
    days = both_user_days(feed, messages).checkpoint()
    split = [days.where(F.col("service") == s) for s in ("feed", "messages")]
    for from_days, from_logs in (
            (kpis.feed_daily_kpis(feed, as_of, 8, user_days=days), kpis.feed_daily_kpis(feed, as_of, 8)),
            (kpis.message_daily_kpis(messages, as_of, 8, user_days=days), kpis.message_daily_kpis(messages, as_of, 8)),
            (kpis.stickiness(*split, as_of), kpis.stickiness(feed, messages, as_of))):
        assert sorted(map(tuple, from_days.collect())) == sorted(map(tuple, from_logs.collect()))
