"""Cohorts: first activity, daily retention by source and weekly audience movement.

Every operator first reduces events to distinct user-periods (map-side
combined), so the windows that follow see at most one row per user and period:
a user with millions of events costs no more than one with a single event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.operators.common import as_date, day_range, week_start


def first_seen(events: DataFrame, user: str = "user_id", time: str = "time") -> DataFrame:
    """Each user's first active UTC day and the Monday of that day, over all history."""
    return (events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
            .groupBy(user).agg(F.min(F.to_date(time)).alias("first_day"))
            .withColumn("first_week", F.trunc("first_day", "week")))


def cohort_retention(events: DataFrame, start, end, horizon: int = 14,
                     segment: str = "source", values=("ads", "organic"),
                     first: DataFrame | None = None) -> DataFrame:
    """Active users per (cohort day, days since first activity), split by acquisition source.

    The cohort is the user's first day over the whole log, so the date range
    applies after first activity is known.  Only first activity needs the whole
    history (two columns, one row per user; a stored first-seen table can be
    passed as ``first``); user-days are read for the date range alone, which
    reaches the Parquet scan as a pushed filter.  ``max_<v>`` is the largest
    ``users_<v>`` over the cohort's cells.  Cells with no active user have no row.
    """
    s, e = as_date(start), as_date(end)
    first = first if first is not None else first_seen(events)
    cohorts = (first.select("user_id", F.col("first_day").alias("cohort_day"))
               .where(F.col("cohort_day").between(F.lit(s), F.lit(e))))
    # (user, day, segment) is unique here, so counting rows per cell counts distinct users.
    user_days = (events.where(F.col("user_id").isNotNull() & day_range("time", s, e))
                 .select("user_id", F.to_date("time").alias("day"), F.col(segment).alias("_seg"))
                 .distinct())
    cells = (user_days.join(cohorts, "user_id")
             .withColumn("days_distance", F.datediff("day", "cohort_day"))
             .where(F.col("days_distance").between(0, horizon))
             .groupBy("cohort_day", "days_distance")
             .agg(*[F.count_if(F.col("_seg") == v).alias(f"users_{v}") for v in values]))
    by_cohort = Window.partitionBy("cohort_day")
    return cells.select(
        F.date_format("cohort_day", "yyyy-MM-dd").alias("cohort"),
        F.col("days_distance").cast("int").alias("days_distance"),
        *[F.col(f"users_{v}").cast("long").alias(f"users_{v}") for v in values],
        *[F.max(f"users_{v}").over(by_cohort).cast("long").alias(f"max_{v}") for v in values])


def retention_matrix(cells: DataFrame, horizon: int = 14, values=("ads", "organic")) -> DataFrame:
    """Cohort x distance table of ``users / max`` per source, one column per day 0..horizon."""
    stacked = None
    for v in values:
        part = cells.select("cohort", F.lit(v).alias("source"), "days_distance",
                            F.try_divide(F.col(f"users_{v}").cast("double"),
                                         F.col(f"max_{v}").cast("double")).alias("share"))
        stacked = part if stacked is None else stacked.unionByName(part)
    wide = (stacked.groupBy("cohort", "source")
            .pivot("days_distance", list(range(horizon + 1)))
            .agg(F.first("share")))
    return wide.select("cohort", "source",
                       *[F.col(str(d)).cast("double").alias(f"d{d}") for d in range(horizon + 1)])


def _user_weeks(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
            .select("user_id", week_start("time").alias("week_start")).distinct())


def weekly_cohort_audience(events: DataFrame) -> DataFrame:
    """Per cohort week and active week: new, retained and churned users against the cohort size."""
    uw = _user_weeks(events)
    uw = uw.withColumn("cohort_week", F.min("week_start").over(Window.partitionBy("user_id")))
    cells = uw.groupBy("cohort_week", "week_start").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("week_start") == F.col("cohort_week"), F.col("active"))).over(
        Window.partitionBy("cohort_week"))
    first = F.col("week_start") == F.col("cohort_week")
    return (cells.withColumn("size", size).select(
        "cohort_week", "week_start",
        F.date_add("week_start", 6).alias("end_of_week"),
        F.when(first, F.col("size")).otherwise(0).cast("long").alias("new_users"),
        F.when(first, 0).otherwise(F.col("active")).cast("long").alias("retained_users"),
        (F.col("size") - F.col("active")).cast("long").alias("churn_users")))


def weekly_audience_flow(events: DataFrame) -> DataFrame:
    """Per week from the first to the last observed: new, retained from last week, churned since.

    Built from each user's previous and next active week, so no (user, week)
    grid is ever materialized; weeks with no activity still get a row.
    """
    uw = _user_weeks(events)
    w = Window.partitionBy("user_id").orderBy("week_start")
    flagged = uw.select("week_start",
                        F.lag("week_start").over(w).alias("prev"),
                        F.lead("week_start").over(w).alias("next"))
    arrivals = flagged.groupBy("week_start").agg(
        F.count_if(F.col("prev").isNull()).alias("new_users"),
        F.count_if(F.col("prev") == F.date_sub("week_start", 7)).alias("retained_users"))
    leaving = (flagged.where(F.col("next").isNull() | (F.col("next") != F.date_add("week_start", 7)))
               .groupBy(F.date_add("week_start", 7).alias("week_start"))
               .agg(F.count(F.lit(1)).alias("churned_users")))
    span = uw.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (weeks.join(arrivals, "week_start", "left").join(leaving, "week_start", "left")
            .select("week_start",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("new_users", "retained_users", "churned_users")]))


# Reference SQL (DuckDB); placeholders are ISO dates.
FIRST_SEEN_SQL = """
SELECT user_id, min(CAST(time AS DATE)) AS first_day,
       CAST(date_trunc('week', min(CAST(time AS DATE))) AS DATE) AS first_week
FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY user_id
"""

COHORT_RETENTION_SQL = """
WITH ud AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) AS day, source FROM feed_actions
  WHERE user_id IS NOT NULL AND time IS NOT NULL),
fs AS (SELECT user_id, min(day) AS cohort_day FROM ud GROUP BY user_id),
cells AS (
  SELECT f.cohort_day, CAST(u.day - f.cohort_day AS INTEGER) AS days_distance,
         count(DISTINCT CASE WHEN u.source = 'ads' THEN u.user_id END) AS users_ads,
         count(DISTINCT CASE WHEN u.source = 'organic' THEN u.user_id END) AS users_organic
  FROM ud u JOIN fs f USING (user_id)
  WHERE f.cohort_day BETWEEN DATE '{start}' AND DATE '{end}'
    AND u.day BETWEEN DATE '{start}' AND DATE '{end}'
    AND u.day - f.cohort_day BETWEEN 0 AND {horizon}
  GROUP BY 1, 2)
SELECT strftime(cohort_day, '%Y-%m-%d') AS cohort, days_distance,
       CAST(users_ads AS BIGINT) AS users_ads, CAST(users_organic AS BIGINT) AS users_organic,
       CAST(max(users_ads) OVER (PARTITION BY cohort_day) AS BIGINT) AS max_ads,
       CAST(max(users_organic) OVER (PARTITION BY cohort_day) AS BIGINT) AS max_organic
FROM cells
"""

WEEKLY_COHORT_AUDIENCE_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week_start
  FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
c AS (SELECT user_id, min(week_start) AS cohort_week FROM uw GROUP BY user_id),
cells AS (
  SELECT cohort_week, week_start, count(*) AS active
  FROM uw JOIN c USING (user_id) GROUP BY 1, 2),
sz AS (SELECT cohort_week, active AS size FROM cells WHERE week_start = cohort_week)
SELECT cohort_week, week_start, CAST(week_start + 6 AS DATE) AS end_of_week,
       CAST(CASE WHEN week_start = cohort_week THEN size ELSE 0 END AS BIGINT) AS new_users,
       CAST(CASE WHEN week_start = cohort_week THEN 0 ELSE active END AS BIGINT) AS retained_users,
       CAST(size - active AS BIGINT) AS churn_users
FROM cells JOIN sz USING (cohort_week)
"""

WEEKLY_AUDIENCE_FLOW_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week_start
  FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM uw),
fw AS (SELECT user_id, min(week_start) AS first_week FROM uw GROUP BY user_id)
SELECT w.week_start,
  CAST((SELECT count(*) FROM fw WHERE fw.first_week = w.week_start) AS BIGINT) AS new_users,
  CAST((SELECT count(*) FROM uw a JOIN uw b ON a.user_id = b.user_id
        WHERE a.week_start = w.week_start AND b.week_start = w.week_start - 7) AS BIGINT) AS retained_users,
  CAST((SELECT count(*) FROM uw b WHERE b.week_start = w.week_start - 7
        AND NOT EXISTS (SELECT 1 FROM uw a WHERE a.user_id = b.user_id AND a.week_start = w.week_start)) AS BIGINT)
    AS churned_users
FROM weeks w
"""
