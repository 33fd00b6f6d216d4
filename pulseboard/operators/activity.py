"""Daily activity mart: per-user activity of one day, merged profiles and dimension slices.

The plan is two pruned scans restricted to one day, one aggregation per side
keyed by user (map-side combined, so a very active account costs one row per
task), a full outer join on the co-partitioned aggregates and a single
unpivoted aggregation for all three dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.common import action_kind, as_date, day_range, gender_label, known_age

MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ("os", "gender", "age")


def feed_user_activity(feed: DataFrame, day) -> DataFrame:
    """Per user active in the feed on ``day``: views, likes and max os, gender label and age."""
    d = as_date(day)
    kind = action_kind()
    return (feed.where(day_range("time", d, d) & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_if(kind == "view").alias("views"),
                 F.count_if(kind == "like").alias("likes"),
                 F.max("os").alias("os"),
                 F.max(gender_label()).alias("gender"),
                 F.max(known_age()).alias("age")))


def message_user_activity(messages: DataFrame, day) -> DataFrame:
    """Per user who sent or received a message on ``day``: counts on both sides.

    ``users_sent`` counts distinct recipients and ``users_received`` distinct
    senders.  Attributes are maxima over the rows the user sent.
    """
    d = as_date(day)
    rows = messages.where(day_range("time", d, d))
    sent = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent"),
                 F.max("os").alias("os"),
                 F.max(gender_label()).alias("gender"),
                 F.max(known_age()).alias("age")))
    received = (rows.where(F.col("receiver_id").isNotNull())
                .groupBy(F.col("receiver_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("messages_received"),
                     F.count_distinct("user_id").alias("users_received")))
    both = sent.join(received, "user_id", "full")
    return both.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("messages_sent", "users_sent", "messages_received", "users_received")],
        "os", "gender", "age")


def user_activity(feed_users: DataFrame, message_users: DataFrame) -> DataFrame:
    """One profile per user of either service; feed attributes win, then message, then 'unknown'."""
    f, m = feed_users.alias("f"), message_users.alias("m")
    joined = f.join(m, F.col("f.user_id") == F.col("m.user_id"), "full")

    def attr(name):
        return F.coalesce(F.col(f"f.{name}").cast("string"), F.col(f"m.{name}").cast("string"),
                          F.lit("unknown")).alias(name)

    def measure(side, name):
        return F.coalesce(F.col(f"{side}.{name}"), F.lit(0)).cast("long").alias(name)

    return joined.select(
        F.coalesce(F.col("f.user_id"), F.col("m.user_id")).alias("user_id"),
        attr("os"), attr("gender"), attr("age"),
        measure("f", "views"), measure("f", "likes"),
        measure("m", "messages_received"), measure("m", "messages_sent"),
        measure("m", "users_received"), measure("m", "users_sent"))


def user_activity_profile(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """Profiles of every user active on ``day`` in the feed or the messenger."""
    return user_activity(feed_user_activity(feed, day), message_user_activity(messages, day))


def dimension_mart(profiles: DataFrame, day, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Sum the six measures per value of each dimension (one unpivot, one aggregation).

    ``users_*`` are sums of per-user distinct counts, as the mart defines them.
    """
    long = profiles.unpivot(ids=MEASURES, values=list(dims),
                            variableColumnName="dimension", valueColumnName="dimension_value")
    return (long.groupBy("dimension", "dimension_value")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
            .select(F.lit(as_date(day)).alias("event_date"), "dimension", "dimension_value", *MEASURES))


def daily_dimension_mart(feed: DataFrame, messages: DataFrame, day) -> DataFrame:
    """The mart rows of one day straight from the two logs."""
    return dimension_mart(user_activity_profile(feed, messages, day), day)


# Reference SQL (DuckDB) for the same results; {day} is an ISO date.
FEED_USER_ACTIVITY_SQL = """
SELECT user_id,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE lower(trim(action)) = 'like') AS BIGINT) AS likes,
       max(os) AS os,
       max(CASE WHEN gender = 1 THEN 'male' WHEN gender IS NOT NULL THEN 'female' END) AS gender,
       max(CASE WHEN age > 0 THEN age END) AS age
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '{day}' AND user_id IS NOT NULL
GROUP BY user_id
"""

MESSAGE_USER_ACTIVITY_SQL = """
WITH r AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '{day}'),
sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
         max(os) AS os,
         max(CASE WHEN gender = 1 THEN 'male' WHEN gender IS NOT NULL THEN 'female' END) AS gender,
         max(CASE WHEN age > 0 THEN age END) AS age
  FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
recv AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received,
         count(DISTINCT user_id) AS users_received
  FROM r WHERE receiver_id IS NOT NULL GROUP BY receiver_id)
SELECT coalesce(s.user_id, v.user_id) AS user_id,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received,
       os, gender, age
FROM sent s FULL JOIN recv v ON s.user_id = v.user_id
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH f AS ({FEED_USER_ACTIVITY_SQL}), m AS ({MESSAGE_USER_ACTIVITY_SQL})
SELECT coalesce(f.user_id, m.user_id) AS user_id,
       coalesce(f.os, m.os, 'unknown') AS os,
       coalesce(f.gender, m.gender, 'unknown') AS gender,
       coalesce(CAST(f.age AS VARCHAR), CAST(m.age AS VARCHAR), 'unknown') AS age,
       CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(m.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(m.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(m.users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(m.users_sent, 0) AS BIGINT) AS users_sent
FROM f FULL JOIN m ON f.user_id = m.user_id
"""

DIMENSION_MART_SQL = f"""
WITH p AS ({USER_ACTIVITY_PROFILE_SQL}),
l AS (
  SELECT 'os' AS dimension, os AS dimension_value, * FROM p
  UNION ALL SELECT 'gender', gender, * FROM p
  UNION ALL SELECT 'age', age, * FROM p)
SELECT DATE '{{day}}' AS event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM l GROUP BY dimension, dimension_value
"""
