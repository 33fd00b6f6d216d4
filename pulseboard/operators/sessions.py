"""Sessions of activity across the news feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_report(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per UTC day on which they begin: number, users, services used, actions and mean length.

    A row more than the gap after its user's previous row begins a new session.  Rows are first
    summed up per user and slot of one gap's length: rows of a slot always belong together, so a very
    busy account is sorted by its slots, not by its rows.  Rows without a time are left out; rows
    without a user count as those of one unknown user, who is not counted in ``users``.
    """
    gap = int(gap_minutes) * 60_000_000
    rows = (feed.select("user_id", "time", F.lit(True).alias("is_feed"))
            .unionByName(messages.select("user_id", "time", F.lit(False).alias("is_feed")))
            .where("time is not null").withColumn("at", F.unix_micros("time")))
    slots = rows.groupBy("user_id", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("actions"),
        F.bool_or("is_feed").alias("feed"), F.bool_or(~F.col("is_feed")).alias("messages"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("actions").alias("actions"),
        F.bool_or("feed").alias("feed"), F.bool_or("messages").alias("messages"))
    day = F.to_date(F.timestamp_micros("start")).alias("day")
    only = {"feed_only": F.col("feed") & ~F.col("messages"), "messages_only": ~F.col("feed") & F.col("messages"),
            "both": F.col("feed") & F.col("messages")}
    per_user = sessions.groupBy(day, "user_id").agg(
        F.count("*").alias("sessions"), *[F.count_if(c).alias(name) for name, c in only.items()],
        F.sum("actions").alias("actions"), F.sum(F.col("end") - F.col("start")).alias("length"))
    return per_user.groupBy("day").agg(
        F.sum("sessions").alias("sessions"), F.count("user_id").alias("users"), *[F.sum(name).alias(name) for name in only],
        F.sum("actions").alias("actions"), (F.sum("length") / F.sum("sessions") / 60e6).alias("mean_minutes"))


# Reference SQL (DuckDB) with a gap of 30 minutes.
SESSION_REPORT_SQL = """
WITH r AS (SELECT user_id, time, true AS f FROM feed_actions UNION ALL SELECT user_id, time, false FROM message_actions),
b AS (SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true) AS begins
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY time)),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY time) AS session FROM b),
s AS (SELECT user_id, session, min(time) AS start, epoch_us(max(time)) - epoch_us(min(time)) AS length, count(*) AS actions,
             bool_or(f) AS f, bool_or(NOT f) AS m FROM n GROUP BY 1, 2)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE f AND NOT m) AS feed_only, count(*) FILTER (WHERE m AND NOT f) AS messages_only,
       count(*) FILTER (WHERE f AND m) AS both, CAST(sum(actions) AS BIGINT) AS actions,
       sum(length) / count(*) / 60e6 AS mean_minutes
FROM s GROUP BY 1
"""
