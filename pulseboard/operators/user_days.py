"""One row per service, user and day: what reports and cohorts need of the logs, at a fraction of their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.common import action_kind, day_range

USER_DAY_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()), T.StructField("user_id", T.LongType()), T.StructField("day", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("views", "likes", "messages")],
    *[T.StructField(c, T.TimestampType()) for c in ("first_time", "last_time")],
    *[T.StructField(c, T.ArrayType(T.StringType())) for c in ("sources", "systems", "countries")]])
SETS = {"sources": "source", "systems": "os", "countries": "country"}


def user_days(events: DataFrame, service: str) -> DataFrame:
    """Reduce a log to user days; ``service`` is 'feed' or 'messages' (by sender).

    Repeated rows count each time.  The sets hold distinct non-null values in code-point order.  Rows
    without a user or time are left out.
    """
    kind = action_kind() if service == "feed" else F.lit(None).cast("string")
    rows = F.lit(0) if service == "feed" else F.count(F.lit(1))
    return (events.where("user_id is not null and time is not null")
            .groupBy("user_id", F.to_date("time").alias("day"))
            .agg(F.count_if(kind == "view").alias("views"), F.count_if(kind == "like").alias("likes"),
                 rows.cast("long").alias("messages"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 *[F.sort_array(F.collect_set(column)).alias(name) for name, column in SETS.items()])
            .select(F.lit(service).alias("service"), *USER_DAY_SCHEMA.fieldNames()[1:]))


def both_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """User days of both logs, stacked."""
    return user_days(feed, "feed").unionByName(user_days(messages, "messages"))


def merged_user_days(parts: DataFrame) -> DataFrame:
    """User days from several parts of the logs, as if these had been reduced together."""
    return parts.groupBy("service", "user_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages")],
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        *[F.sort_array(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in SETS])


def _has(column: str, value: str) -> Column:
    return F.array_contains(column, value)


def flagged_days(days: DataFrame, service: str, first_day, last_day, home_country: str) -> DataFrame:
    """One service's user days in a range, with the flags that daily KPIs count."""
    return (days.where((F.col("service") == service) & F.col("day").between(F.lit(first_day), F.lit(last_day)))
            .select("user_id", "day", "views", "likes", "messages",
                    F.exists("countries", lambda c: F.lower(F.trim(c)) != F.lit(home_country.lower())).alias("foreign"),
                    _has("sources", "ads").alias("ads"), _has("sources", "organic").alias("organic"),
                    _has("systems", "Android").alias("android"), _has("systems", "iOS").alias("ios")))


def first_days(days: DataFrame, service: str) -> DataFrame:
    """Each user's first active day in one service."""
    return days.where(F.col("service") == service).groupBy("user_id").agg(F.min("day").alias("first_day"))


def active_days(events: DataFrame, lo, hi) -> DataFrame:
    """Distinct (user_id, day) of a log, or of one service's user days, in a range of days."""
    if "time" in events.columns:
        return (events.where(day_range("time", lo, hi) & F.col("user_id").isNotNull())
                .select("user_id", F.to_date("time").alias("day")).distinct())
    return events.where(F.col("day").between(F.lit(lo), F.lit(hi))).select("user_id", "day")
