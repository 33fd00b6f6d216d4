"""Stored results: reruns replace, other partitions stay, inputs are checked."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pulseboard.plans import jobs, standard
from pulseboard.sources.tables import SchemaMismatch, read_event_range, table_path
from pulseboard.sources.text import INVOICE_HEADER, read_locale_csv


def test_mart_load_is_idempotent_per_day(spark, sf001, scratch):
    loc = f"{scratch}/mart"
    first = standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 21), location=loc)
    n = first.count()
    assert n > 0
    standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 20), location=loc)
    again = standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 21), location=loc).count()
    assert again == n
    all_rows = spark.read.parquet(loc)
    per_day = {r.event_date: r["count"] for r in all_rows.groupBy("event_date").count().collect()}
    assert set(per_day) == {dt.date(2024, 4, 19), dt.date(2024, 4, 20)}
    assert per_day[dt.date(2024, 4, 20)] == n


def test_mart_is_registered_as_a_partitioned_table(spark, sf001, scratch):
    loc = f"{scratch}/mart"
    standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 21), location=loc, table="mart_test")
    standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 22), location=loc, table="mart_test")
    parts = {r.partition for r in spark.sql("SHOW PARTITIONS mart_test").collect()}
    assert parts == {"event_date=2024-04-20", "event_date=2024-04-21"}
    n = spark.sql("SELECT count(*) AS n FROM mart_test WHERE event_date = DATE'2024-04-20'").first().n
    assert n == standard.dimension_mart(spark, sf001).count()


def test_mart_load_of_a_quiet_day_empties_the_partition(spark, sf001, scratch):
    loc = f"{scratch}/mart"
    standard.daily_activity_mart_load(spark, sf001, dt.date(2024, 4, 21), location=loc)
    empty_feed = standard._feed(spark, sf001).limit(0)
    empty_msgs = standard._messages(spark, sf001).limit(0)
    got = jobs.daily_activity_mart_load(spark, empty_feed, empty_msgs, dt.date(2024, 4, 21), loc)
    assert got.count() == 0


def test_alert_outbox_rerun_replaces(spark, sf001, scratch):
    box = f"{scratch}/alerts"
    a = standard.metric_alert_run(spark, sf001, outbox=box).count()
    b = standard.metric_alert_run(spark, sf001, outbox=box).count()
    assert a == b
    assert spark.read.parquet(box).count() == a


def test_report_outbox_rerun_replaces(spark, sf001, scratch):
    box = f"{scratch}/report"
    a = standard.daily_report_run(spark, sf001, outbox=box)
    rows = a.collect()
    keys = {(r.section, r.metric) for r in rows}
    assert len(keys) == len(rows)
    assert {"feed", "messages", "overlap"} <= {r.section for r in rows}
    standard.daily_report_run(spark, sf001, outbox=box)
    assert spark.read.parquet(box).count() == len(rows)


def test_backfill_rejects_ranges_off_bucket_edges(spark, sf001, scratch):
    with pytest.raises(ValueError):
        standard.backfill_buckets(spark, sf001, dt.datetime(2024, 4, 25, 0, 7), dt.datetime(2024, 4, 26), f"{scratch}/b")


def test_rfm_run_replaces_its_period(spark, sf001, scratch):
    loc = f"{scratch}/rfm"
    a = standard.rfm_segmentation_run(spark, sf001, location=loc).count()
    standard.rfm_segmentation_run(spark, sf001, location=loc)
    assert spark.read.parquet(loc).count() == a


def test_read_event_range_checks_the_schema(spark, sf001, scratch):
    bad = f"{scratch}/bad.parquet"
    standard._feed(spark, sf001).withColumn("age", F.col("age").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_event_range(spark, bad, "2024-04-20", "2024-04-21")
    got = read_event_range(spark, table_path(sf001, "feed_actions"), "2024-04-20", "2024-04-21")
    assert got.where(F.to_date("time") != dt.date(2024, 4, 20)).count() == 0


def test_locale_csv_round_trip_and_rejects(spark, scratch):
    path = f"{scratch}/export"
    os.makedirs(path)
    header = ";".join(INVOICE_HEADER)
    # Made-up invoice lines for the test, including one unparsable price and one bad date.
    lines = [header,
             "536365;85123A;CRÈME BRÛLÉE SET;6;01.12.2010 08:26;2,55;17850;United Kingdom",
             "C536379;D;Discount  ;-1;01.12.2010 09:41;27,5;14527;United Kingdom",
             "536366;22633;HAND WARMER;6;01.12.2010 08:28;abc;17850;United Kingdom",
             "536367;22632;HAND WARMER RED;6;31.02.2010 08:28;1,85;;France",
             "536368;POST;POSTAGE;1;01.12.2010 09:00;18,00;;France"]
    with open(f"{path}/part-0.csv", "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("latin-1"))
    rows, rejects = read_locale_csv(spark, path)
    got = {r.invoice: r for r in rows.collect()}
    assert set(got) == {"536365", "C536379", "536368"}
    assert got["536365"].description == "CRÈME BRÛLÉE SET"
    assert str(got["536365"].price) == "2.5500"
    assert got["536365"].invoice_date == dt.datetime(2010, 12, 1, 8, 26)
    assert got["C536379"].description == "Discount  " and got["C536379"].quantity == -1
    assert got["536368"].customer_id is None
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["invoice_date", "price"]


def test_first_seen_store_grows_to_the_whole_log_result(spark, sf001, scratch):
    from pulseboard.operators.cohorts import first_seen
    feed = standard._feed(spark, sf001)
    loc = f"{scratch}/first_seen"
    whole = {(r.user_id, r.first_day) for r in first_seen(feed).collect()}
    # Built up to 2024-03-10, then moved on in irregular steps, with a rerun and an older day in between.
    for day in (dt.date(2024, 3, 10), dt.date(2024, 3, 11), dt.date(2024, 3, 20), dt.date(2024, 3, 20),
                dt.date(2024, 3, 12), dt.date(2024, 4, 30)):
        got = {(r.user_id, r.first_day) for r in jobs.update_first_seen_store(spark, feed, loc, day).collect()}
        assert {u for u, _ in got if _ <= day} == {u for u, d in whole if d <= day}
        assert len({u for u, _ in got}) == len(got)
    assert got == whole


def test_report_with_first_seen_store_equals_whole_log_report(spark, sf001, scratch):
    as_of = dt.date(2024, 4, 21)
    feed, messages = standard._feed(spark, sf001), standard._messages(spark, sf001)
    plain = jobs.daily_report_run(spark, feed, messages, as_of, f"{scratch}/a")
    # The feed store starts three weeks behind the report; the message store is built by the run.
    jobs.update_first_seen_store(spark, feed, f"{scratch}/fs/feed", dt.date(2024, 4, 1))
    stored = jobs.daily_report_run(spark, feed, messages, as_of, f"{scratch}/b", first_seen=f"{scratch}/fs")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, stored.collect()))


def test_first_seen_store_picks_up_late_rows_within_the_lookback(spark, scratch):
    loc = f"{scratch}/first_seen"
    t = lambda day: dt.datetime(2024, 4, day, 12)
    schema = "user_id bigint, time timestamp"
    early = spark.createDataFrame([(1, t(1)), (2, t(9)), (2, t(10))], schema)
    jobs.update_first_seen_store(spark, early, loc, dt.date(2024, 4, 10))
    # A row of April 8 for user 2 arrives after the store was built through April 10 (made up for the test).
    late = spark.createDataFrame([(1, t(1)), (2, t(8)), (2, t(9)), (2, t(10)), (3, t(11))], schema)
    got = {r.user_id: r.first_day for r in jobs.update_first_seen_store(spark, late, loc, dt.date(2024, 4, 11))
           .collect()}
    assert got == {1: dt.date(2024, 4, 1), 2: dt.date(2024, 4, 8), 3: dt.date(2024, 4, 11)}
