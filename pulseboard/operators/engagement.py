"""Engagement reports: activity by time of day, post popularity, activity tiers, drop breakdowns,
survival of new users by acquisition source and two-way messaging.

These are the numbers behind the feed and messenger dashboards: when users
are active (to set alert thresholds per hour instead of one for the whole
day), which posts draw the views and whether a single account drives them
(viral posts versus scrapers), how the audience splits into light and heavy
users week by week, which segment a drop in daily users comes from, how long
ads and organic users stay, and how many messenger conversations go both ways.

Every report first reduces events to one row per (user, period) and counts
those rows, so an account with millions of events costs one row per period;
grand totals are attached as scalar subqueries (one value each), and a table
that feeds both its rows and its total is checkpointed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.numeric import pct, round_half_even, safe_div
from pulseboard.operators.cohorts import first_seen
from pulseboard.operators.common import action_kind, as_date, day_range, week_start
from pulseboard.session import checkpoint_root

# Upper bounds of views per active day for each activity tier, in order; users above the last are "extreme".
ACTIVITY_TIERS = (("light", 5), ("regular", 20), ("heavy", 100))


def _feed_rows(feed: DataFrame, start=None, end=None) -> DataFrame:
    rows = feed.where(F.col("user_id").isNotNull())
    if start is not None and end is not None:
        rows = rows.where(day_range("time", start, end))
    return rows


def hourly_activity_profile(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per ISO weekday (1 = Monday) and hour of day: typical feed users, views, likes and CTR.

    Each clock hour from the first to the last active one gives one
    observation (distinct users, views, likes; zero in an hour without rows);
    the report holds the hours observed and the mean, minimum and maximum of
    users per hour, mean views and likes per hour, and CTR as
    summed likes over summed views in percent.  ``start`` and ``end`` bound the
    days (inclusive) when given.
    """
    kind = action_kind()
    rows = _feed_rows(feed, start, end)
    per_user = (rows.groupBy(F.date_trunc("hour", "time").alias("hour_ts"), "user_id")
                .agg(F.count_if(kind == "view").alias("views"), F.count_if(kind == "like").alias("likes")))
    active = per_user.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    # Every clock hour of the span is an observation, so an hour without any row (an outage) counts
    # as zero users; the grid grows with the span's hours, not with the rows.
    span = active.agg(F.min("hour_ts").alias("_lo"), F.max("hour_ts").alias("_hi"))
    hours = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    per_hour = hours.join(active, "hour_ts", "left").select(
        "hour_ts", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("users", "views", "likes")])
    slots = per_hour.groupBy((F.weekday("hour_ts") + 1).alias("weekday"), F.hour("hour_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("hours_observed"), F.avg("users").alias("avg_users"),
        F.min("users").alias("min_users"), F.max("users").alias("max_users"),
        F.avg("views").alias("avg_views"), F.avg("likes").alias("avg_likes"),
        F.sum("views").alias("_views"), F.sum("likes").alias("_likes"))
    return slots.select(
        F.col("weekday").cast("int"), F.col("hour").cast("int"), F.col("hours_observed").cast("long"),
        round_half_even("avg_users").alias("avg_users"), F.col("min_users").cast("long"),
        F.col("max_users").cast("long"), round_half_even("avg_views").alias("avg_views"),
        round_half_even("avg_likes").alias("avg_likes"), pct("_likes", "_views").alias("ctr_pct"))


def post_popularity(feed: DataFrame, start=None, end=None) -> DataFrame:
    """Per post: views, likes, CTR, distinct viewers, its share of all views, and the top viewer's share.

    ``top_viewer_pct`` is the share of the post's views made by its single
    heaviest viewer: near 100 for a post pumped by one account (a scraper),
    low for a post that spread (viral).  ``views_share_pct`` is the post's
    views over all views of the period, in percent with 4 decimals.
    """
    kind = action_kind()
    rows = _feed_rows(feed, start, end)
    per_user = rows.groupBy("post_id", "user_id").agg(
        F.count_if(kind == "view").alias("views"), F.count_if(kind == "like").alias("likes"))
    posts = per_user.groupBy("post_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(F.col("views") > 0).alias("viewers"), F.count_if(F.col("likes") > 0).alias("likers"),
        F.max("views").alias("_top"))
    # The per-post table feeds both the rows and their total: computed once, stored in the shared folder.
    checkpoint_root(posts.sparkSession)
    posts = posts.checkpoint(eager=True)
    total_views = posts.agg(F.sum("views")).scalar()
    return posts.select(
        "post_id", F.col("views").cast("long"), F.col("likes").cast("long"), pct("likes", "views").alias("ctr_pct"),
        F.col("viewers").cast("long"), F.col("likers").cast("long"),
        round_half_even(F.lit(100.0) * safe_div(F.col("views"), total_views), 4).alias("views_share_pct"),
        pct("_top", "views").alias("top_viewer_pct"))


def activity_tier(views_per_day, tiers: Sequence[tuple[str, float]] = ACTIVITY_TIERS):
    """Tier name of a views-per-active-day value: the first tier whose bound it is below."""
    expr = None
    for name, bound in tiers:
        cond = views_per_day < F.lit(float(bound))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("extreme"))


def user_segments_by_activity(feed: DataFrame, tiers: Sequence[tuple[str, float]] = ACTIVITY_TIERS,
                              start=None, end=None) -> DataFrame:
    """Per week (Monday) and activity tier: users, their share of the week's users, and their views.

    A user's tier in a week comes from views per active day that week (days
    with any feed action).  ``views_share_pct`` shows how much of the week's
    viewing each tier makes, so one heavy account stands out.
    """
    kind = action_kind()
    rows = _feed_rows(feed, start, end)
    user_days = rows.groupBy("user_id", F.to_date("time").alias("day")).agg(
        F.count_if(kind == "view").alias("views"))
    user_weeks = user_days.groupBy("user_id", week_start("day").alias("week")).agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("active_days"))
    tiered = user_weeks.withColumn("tier", activity_tier(F.col("views") / F.col("active_days"), tiers))
    cells = tiered.groupBy("week", "tier").agg(F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"))
    # At most a handful of tier rows per week.
    week = Window.partitionBy("week")
    return cells.select(
        "week", "tier", F.col("users").cast("long"), pct(F.col("users"), F.sum("users").over(week)).alias("users_pct"),
        F.col("views").cast("long"), pct(F.col("views"), F.sum("views").over(week)).alias("views_share_pct"))


def activity_drop_breakdown(feed: DataFrame, day, dims: Sequence[str] = ("source", "os", "country"),
                            lag_days: int = 7) -> DataFrame:
    """Where a change in daily feed users comes from: users per segment on ``day`` and ``lag_days`` before.

    Per (dimension, value): distinct users on both days, the change and its
    percent, and the segment's part of the total change of daily users in
    percent.  Values are trimmed and lower-cased; a missing value is
    ``unknown``.  A user whose value changed during a day counts in both
    segments.
    """
    d = as_date(day)
    before = d - dt.timedelta(days=int(lag_days))
    rows = feed.where(F.col("user_id").isNotNull()
                      & (day_range("time", d, d) | day_range("time", before, before)))
    rows = rows.select("user_id", F.to_date("time").alias("day"), *[
        F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("unknown")).alias(c) for c in dims])
    segs = (rows.unpivot(ids=["user_id", "day"], values=list(dims), variableColumnName="dimension",
                         valueColumnName="value").distinct())
    cells = segs.groupBy("dimension", "value").agg(
        F.count_if(F.col("day") == F.lit(d)).alias("users"),
        F.count_if(F.col("day") == F.lit(before)).alias("users_before"))
    totals = rows.select("user_id", "day").distinct().agg(
        (F.count_if(F.col("day") == F.lit(d)) - F.count_if(F.col("day") == F.lit(before))).alias("c"))
    change = F.col("users") - F.col("users_before")
    return cells.select(
        F.lit(d).alias("day"), "dimension", "value", F.col("users").cast("long"),
        F.col("users_before").cast("long"), change.cast("long").alias("change"),
        pct(change, F.col("users_before")).alias("change_pct"),
        pct(change, totals.scalar()).alias("share_of_change_pct"))


def message_reciprocity(messages: DataFrame, start=None, end=None) -> DataFrame:
    """Per UTC day: messages, directed sender-recipient pairs, conversations and the share answered.

    A conversation is an unordered pair of distinct users with a message in
    either direction that day; it is reciprocated when both wrote to each
    other.  Pairs are keyed as (smaller id, larger id) with one flag per
    direction, so a busy account adds one row per partner, not per message.
    Messages to oneself and without a recipient are counted apart.
    """
    rows = messages.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    if start is not None and end is not None:
        rows = rows.where(day_range("time", start, end))
    day = F.to_date("time").alias("day")
    other = F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id"))
    per_day = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("receiver_id") == F.col("user_id")).alias("self_messages"),
        F.count_if(F.col("receiver_id").isNull()).alias("no_recipient"))
    lo, hi = F.least("user_id", "receiver_id"), F.greatest("user_id", "receiver_id")
    pairs = (rows.where(other).groupBy(day, lo.alias("_a"), hi.alias("_b"))
             .agg(F.bool_or(F.col("user_id") < F.col("receiver_id")).alias("_ab"),
                  F.bool_or(F.col("user_id") > F.col("receiver_id")).alias("_ba")))
    conv = pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.sum(F.col("_ab").cast("long") + F.col("_ba").cast("long")).alias("directed_pairs"),
        F.count_if(F.col("_ab") & F.col("_ba")).alias("reciprocated"))
    out = per_day.join(conv, "day", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "day", F.col("messages").cast("long"),
        F.coalesce(F.col("directed_pairs"), zero).cast("long").alias("directed_pairs"),
        F.coalesce(F.col("conversations"), zero).cast("long").alias("conversations"),
        F.coalesce(F.col("reciprocated"), zero).cast("long").alias("reciprocated"),
        pct("reciprocated", "conversations").alias("reciprocity_pct"),
        F.col("self_messages").cast("long"), F.col("no_recipient").cast("long"))


SURVIVAL_DAYS = (1, 7, 14, 30)


def source_survival_curve(feed: DataFrame, start, end, days: Sequence[int] = SURVIVAL_DAYS,
                          segment: str = "source") -> DataFrame:
    """Per acquisition source and N in ``days``: the share of users new in [start, end] active N days later.

    A user's cohort day is their first feed day over the whole log and their
    source is the largest ``segment`` value on that day.  Day-N retention
    counts users active exactly N days after their first day.  Users whose
    day N lies after the log's last day cannot be observed yet and are left
    out of that N's denominator (right censoring).  Users without a source on
    their first day form the segment ``unknown``.
    """
    s, e = as_date(start), as_date(end)
    horizon = max(int(d) for d in days)
    first = first_seen(feed).where(F.col("first_day").between(F.lit(s), F.lit(e))).select("user_id", "first_day")
    rows = feed.where(F.col("user_id").isNotNull()
                      & day_range("time", s, e + dt.timedelta(days=horizon)))
    user_days = rows.select("user_id", F.to_date("time").alias("day"), F.col(segment).alias("_seg"))
    seg = (user_days.join(first, "user_id").where(F.col("day") == F.col("first_day"))
           .groupBy("user_id").agg(F.coalesce(F.max("_seg"), F.lit("unknown")).alias("segment")))
    cohort = first.join(seg, "user_id")
    last_day = feed.where(F.col("time").isNotNull()).agg(F.max(F.to_date("time"))).scalar()
    marks = F.array(*[F.lit(int(d)) for d in days])
    eligible = (cohort.select("segment", "first_day", F.explode(marks).alias("day_n"))
                .where(F.date_add("first_day", F.col("day_n")) <= last_day)
                .groupBy("segment", "day_n").agg(F.count(F.lit(1)).alias("cohort_users")))
    active = (user_days.select("user_id", "day").distinct().join(cohort, "user_id")
              .withColumn("day_n", F.datediff("day", "first_day"))
              .where(F.array_contains(marks, F.col("day_n")))
              .groupBy("segment", "day_n").agg(F.count(F.lit(1)).alias("retained_users")))
    out = eligible.join(active, ["segment", "day_n"], "left")
    return out.select(
        "segment", F.col("day_n").cast("int"), F.col("cohort_users").cast("long"),
        F.coalesce(F.col("retained_users"), F.lit(0)).cast("long").alias("retained_users"),
        pct(F.coalesce(F.col("retained_users"), F.lit(0)), F.col("cohort_users")).alias("retention_pct"))


# Reference SQL (DuckDB) for the same results.
HOURLY_ACTIVITY_PROFILE_SQL = """
WITH u AS (
  SELECT date_trunc('hour', time) AS hour_ts, user_id,
         count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
         count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT hour_ts, count(*) AS users, sum(views) AS views, sum(likes) AS likes FROM u GROUP BY 1),
g AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM a),
h AS (SELECT g.hour_ts, coalesce(users, 0) AS users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes
      FROM g LEFT JOIN a USING (hour_ts))
SELECT CAST(isodow(hour_ts) AS INTEGER) AS weekday, CAST(hour(hour_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS hours_observed, round_even(avg(users), 2) AS avg_users,
       CAST(min(users) AS BIGINT) AS min_users, CAST(max(users) AS BIGINT) AS max_users,
       round_even(avg(views), 2) AS avg_views, round_even(avg(likes), 2) AS avg_likes,
       round_even(100.0 * sum(likes) / nullif(sum(views), 0), 2) AS ctr_pct
FROM h GROUP BY 1, 2
"""

POST_POPULARITY_SQL = """
WITH u AS (
  SELECT post_id, user_id,
         count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
         count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT count(*) FILTER (WHERE lower(trim(action)) = 'view') AS total
      FROM feed_actions WHERE user_id IS NOT NULL)
SELECT post_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       round_even(100.0 * sum(likes) / nullif(sum(views), 0), 2) AS ctr_pct,
       CAST(count(*) FILTER (WHERE views > 0) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE likes > 0) AS BIGINT) AS likers,
       round_even(100.0 * sum(views) / nullif(any_value(t.total), 0), 4) AS views_share_pct,
       round_even(100.0 * max(views) / nullif(sum(views), 0), 2) AS top_viewer_pct
FROM u, t GROUP BY post_id
"""

USER_SEGMENTS_BY_ACTIVITY_SQL = """
WITH d AS (
  SELECT user_id, CAST(time AS DATE) AS day, count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT user_id, date_trunc('week', day) AS week, sum(views) AS views, count(*) AS active_days
      FROM d GROUP BY 1, 2),
t AS (SELECT week, views, CASE WHEN views / active_days < 5 THEN 'light' WHEN views / active_days < 20 THEN 'regular'
                               WHEN views / active_days < 100 THEN 'heavy' ELSE 'extreme' END AS tier FROM w),
c AS (SELECT week, tier, count(*) AS users, sum(views) AS views FROM t GROUP BY 1, 2)
SELECT CAST(week AS DATE) AS week, tier, CAST(users AS BIGINT) AS users,
       round_even(100.0 * users / sum(users) OVER (PARTITION BY week), 2) AS users_pct,
       CAST(views AS BIGINT) AS views,
       round_even(100.0 * views / nullif(sum(views) OVER (PARTITION BY week), 0), 2) AS views_share_pct
FROM c
"""

# {day} and {before} are ISO dates.
ACTIVITY_DROP_BREAKDOWN_SQL = """
WITH r AS (
  SELECT user_id, CAST(time AS DATE) AS day, coalesce(lower(trim(source)), 'unknown') AS source,
         coalesce(lower(trim(os)), 'unknown') AS os, coalesce(lower(trim(country)), 'unknown') AS country
  FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) IN (DATE '{day}', DATE '{before}')),
s AS (
  SELECT DISTINCT user_id, day, 'source' AS dimension, source AS value FROM r
  UNION SELECT DISTINCT user_id, day, 'os', os FROM r
  UNION SELECT DISTINCT user_id, day, 'country', country FROM r),
c AS (SELECT dimension, value, count(*) FILTER (WHERE day = DATE '{day}') AS users,
             count(*) FILTER (WHERE day = DATE '{before}') AS users_before FROM s GROUP BY 1, 2),
t AS (SELECT count(DISTINCT user_id) FILTER (WHERE day = DATE '{day}')
             - count(DISTINCT user_id) FILTER (WHERE day = DATE '{before}') AS total FROM r)
SELECT DATE '{day}' AS day, dimension, value, CAST(users AS BIGINT) AS users,
       CAST(users_before AS BIGINT) AS users_before, CAST(users - users_before AS BIGINT) AS change,
       round_even(100.0 * (users - users_before) / nullif(users_before, 0), 2) AS change_pct,
       round_even(100.0 * (users - users_before) / nullif(t.total, 0), 2) AS share_of_change_pct
FROM c, t
"""

MESSAGE_RECIPROCITY_SQL = """
WITH r AS (SELECT * FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
d AS (SELECT CAST(time AS DATE) AS day, count(*) AS messages,
             count(*) FILTER (WHERE receiver_id = user_id) AS self_messages,
             count(*) FILTER (WHERE receiver_id IS NULL) AS no_recipient
      FROM r GROUP BY 1),
p AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id, receiver_id FROM r
      WHERE receiver_id IS NOT NULL AND receiver_id != user_id),
c AS (SELECT a.day, count(*) AS directed_pairs,
             count(*) FILTER (WHERE b.user_id IS NOT NULL) AS both_directions,
             count(*) FILTER (WHERE b.user_id IS NULL) AS one_direction
      FROM p a LEFT JOIN p b ON a.day = b.day AND a.user_id = b.receiver_id AND a.receiver_id = b.user_id
      GROUP BY 1)
SELECT d.day, CAST(messages AS BIGINT) AS messages, CAST(coalesce(directed_pairs, 0) AS BIGINT) AS directed_pairs,
       CAST(coalesce(one_direction + both_directions / 2, 0) AS BIGINT) AS conversations,
       CAST(coalesce(both_directions / 2, 0) AS BIGINT) AS reciprocated,
       round_even(100.0 * (both_directions / 2) / nullif(one_direction + both_directions / 2, 0), 2)
         AS reciprocity_pct,
       CAST(self_messages AS BIGINT) AS self_messages, CAST(no_recipient AS BIGINT) AS no_recipient
FROM d LEFT JOIN c USING (day)
"""

# {start} and {end} are ISO dates.
SOURCE_SURVIVAL_CURVE_SQL = """
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
            WHERE user_id IS NOT NULL AND time IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY 1),
c AS (SELECT f.user_id, f.first_day, coalesce(max(a.source), 'unknown') AS segment
      FROM f JOIN feed_actions a ON a.user_id = f.user_id AND CAST(a.time AS DATE) = f.first_day
      WHERE f.first_day BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1, 2),
n AS (SELECT unnest([1, 7, 14, 30]) AS day_n),
last AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions WHERE time IS NOT NULL),
e AS (SELECT segment, day_n, count(*) AS cohort_users FROM c, n, last
      WHERE c.first_day + CAST(day_n AS INTEGER) <= last.d GROUP BY 1, 2),
r AS (SELECT c.segment, CAST(ud.day - c.first_day AS INTEGER) AS day_n, count(*) AS retained_users
      FROM c JOIN ud USING (user_id) WHERE ud.day - c.first_day IN (1, 7, 14, 30) GROUP BY 1, 2)
SELECT e.segment, CAST(e.day_n AS INTEGER) AS day_n, CAST(cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(retained_users, 0) AS BIGINT) AS retained_users,
       round_even(100.0 * coalesce(retained_users, 0) / cohort_users, 2) AS retention_pct
FROM e LEFT JOIN r ON r.segment = e.segment AND r.day_n = e.day_n
"""
