"""Daily KPI report: feed and messenger audiences, week-over-week changes and overlap.

Distinct counts are computed the cheap way: events are first reduced to one
row per (user, day) carrying Boolean flags, and every "distinct users with X"
becomes a ``count_if`` over those rows.  First activity is read from the whole
log (two columns only) so that returning users are never mistaken for new
ones; a stored first-seen table can be passed instead.  Reports that need many
of these KPIs pass a table of user days (see :mod:`pulseboard.operators.user_days`),
so that each log is read once for posts or recipients and not at all for users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.numeric import pct, round_half_even, safe_div
from pulseboard.operators.cohorts import first_seen
from pulseboard.operators.common import action_kind, as_date, day_range
from pulseboard.operators.user_days import active_days, first_days, flagged_days

FEED_KPI_COLUMNS = ["dau", "new_users", "ret_1day", "foreign_users", "views", "likes",
                    "views_per_user", "likes_per_user", "ctr_pct", "posts", "ads_users",
                    "organic_users", "android_users", "ios_users", "ads_pct", "organic_pct",
                    "android_pct", "ios_pct"]
MESSAGE_KPI_COLUMNS = ["senders", "new_senders", "ret_1day", "messages", "messages_per_sender",
                       "recipients", "senders_per_recipient", "ads_senders", "organic_senders",
                       "android_senders", "ios_senders", "ads_pct", "organic_pct", "android_pct",
                       "ios_pct"]
OVERLAP_COLUMNS = ["feed_only", "messages_only", "both"]


def _window(as_of, days: int) -> tuple[dt.date, dt.date]:
    end = as_date(as_of) - dt.timedelta(days=1)
    return end - dt.timedelta(days=days - 1), end


def feed_daily_kpis(feed: DataFrame, as_of, days: int = 30, home_country: str = "Russia",
                    first: DataFrame | None = None, user_days: DataFrame | None = None) -> DataFrame:
    """Feed KPIs per UTC day in ``[as_of - days, as_of - 1]`` (days with activity only)."""
    lo, hi = _window(as_of, days)
    if first is None:
        first = first_seen(feed) if user_days is None else first_days(user_days, "feed")
    rows = feed.where(day_range("time", lo, hi) & F.col("user_id").isNotNull())
    kind = action_kind()
    flagged = flagged_days(user_days, "feed", lo, hi, home_country) if user_days is not None else (
        rows.groupBy("user_id", F.to_date("time").alias("day"))
        .agg(F.count_if(kind == "view").alias("views"),
             F.count_if(kind == "like").alias("likes"),
             F.bool_or(F.lower(F.trim("country")) != F.lit(home_country.lower())).alias("foreign"),
             F.bool_or(F.col("source") == "ads").alias("ads"),
             F.bool_or(F.col("source") == "organic").alias("organic"),
             F.bool_or(F.col("os") == "Android").alias("android"),
             F.bool_or(F.col("os") == "iOS").alias("ios")))
    flagged = flagged.join(first.select("user_id", "first_day"), "user_id", "left")
    daily = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("first_day") == F.col("day")).alias("new_users"),
        F.count_if(F.col("first_day") == F.date_sub("day", 1)).alias("ret_1day"),
        F.count_if("foreign").alias("foreign_users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if("ads").alias("ads_users"), F.count_if("organic").alias("organic_users"),
        F.count_if("android").alias("android_users"), F.count_if("ios").alias("ios_users"))
    posts = (rows.groupBy(F.to_date("time").alias("day"))
             .agg(F.count_distinct("post_id").alias("posts")))
    k = daily.join(posts, "day", "left")
    return k.select(
        "day",
        *[F.col(c).cast("long").alias(c) for c in ("dau", "new_users", "ret_1day", "foreign_users",
                                                   "views", "likes")],
        round_half_even(safe_div("views", "dau")).alias("views_per_user"),
        round_half_even(safe_div("likes", "dau")).alias("likes_per_user"),
        pct("likes", "views").alias("ctr_pct"),
        F.col("posts").cast("long").alias("posts"),
        *[F.col(c).cast("long").alias(c) for c in ("ads_users", "organic_users", "android_users",
                                                   "ios_users")],
        pct("ads_users", "dau").alias("ads_pct"), pct("organic_users", "dau").alias("organic_pct"),
        pct("android_users", "dau").alias("android_pct"), pct("ios_users", "dau").alias("ios_pct"))


def message_daily_kpis(messages: DataFrame, as_of, days: int = 30,
                       first: DataFrame | None = None, user_days: DataFrame | None = None) -> DataFrame:
    """Messenger KPIs per UTC day in ``[as_of - days, as_of - 1]``; first activity from this log alone."""
    lo, hi = _window(as_of, days)
    if first is None:
        first = first_seen(messages) if user_days is None else first_days(user_days, "messages")
    rows = messages.where(day_range("time", lo, hi))
    senders = rows.where(F.col("user_id").isNotNull())
    flagged = flagged_days(user_days, "messages", lo, hi, "") if user_days is not None else (
        senders.groupBy("user_id", F.to_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"),
             F.bool_or(F.col("source") == "ads").alias("ads"),
             F.bool_or(F.col("source") == "organic").alias("organic"),
             F.bool_or(F.col("os") == "Android").alias("android"),
             F.bool_or(F.col("os") == "iOS").alias("ios")))
    flagged = flagged.join(first.select("user_id", "first_day"), "user_id", "left")
    daily = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("senders"),
        F.count_if(F.col("first_day") == F.col("day")).alias("new_senders"),
        F.count_if(F.col("first_day") == F.date_sub("day", 1)).alias("ret_1day"),
        F.sum("messages").alias("messages"),
        F.count_if("ads").alias("ads_senders"), F.count_if("organic").alias("organic_senders"),
        F.count_if("android").alias("android_senders"), F.count_if("ios").alias("ios_senders"))
    recipients = (rows.groupBy(F.to_date("time").alias("day"))
                  .agg(F.count_distinct("receiver_id").alias("recipients")))
    k = daily.join(recipients, "day", "left")
    return k.select(
        "day",
        *[F.col(c).cast("long").alias(c) for c in ("senders", "new_senders", "ret_1day", "messages")],
        round_half_even(safe_div("messages", "senders")).alias("messages_per_sender"),
        F.coalesce(F.col("recipients"), F.lit(0)).cast("long").alias("recipients"),
        round_half_even(safe_div("senders", "recipients")).alias("senders_per_recipient"),
        *[F.col(c).cast("long").alias(c) for c in ("ads_senders", "organic_senders",
                                                   "android_senders", "ios_senders")],
        pct("ads_senders", "senders").alias("ads_pct"),
        pct("organic_senders", "senders").alias("organic_pct"),
        pct("android_senders", "senders").alias("android_pct"),
        pct("ios_senders", "senders").alias("ios_pct"))


def day1_retention(kpis: DataFrame, service: str, new_col: str) -> DataFrame:
    """``100 * ret_1day / new users of the previous calendar day`` per KPI day.

    The previous day is found by date, not by row position, so a missing day
    gives NULL instead of pairing with an older one.
    """
    today, prev = kpis.alias("t"), kpis.alias("p")
    joined = today.join(prev, F.col("p.day") == F.date_sub(F.col("t.day"), 1), "left")
    return joined.select(F.lit(service).alias("service"), F.col("t.day").alias("day"),
                         pct(F.col("t.ret_1day"), F.col(f"p.{new_col}")).alias("ret_1day_pct"))


def retention_change(events: DataFrame, service: str, day) -> DataFrame:
    """One row: day-1 retention on ``day`` (see :func:`day1_retention`), a week earlier, and the change in percent.

    Only two days of activity are read beside the first activity of the whole log.
    """
    days = [as_date(day), as_date(day) - dt.timedelta(days=7)]
    new = (first_seen(events).select("user_id", F.date_add("first_day", 1).alias("day"), F.lit(True).alias("new"))
           .where(F.col("day").isin(days)))
    active = (events.where((day_range("time", days[0], days[0]) | day_range("time", days[1], days[1])) & F.col("user_id").isNotNull())
              .select("user_id", F.to_date("time").alias("day")).distinct().withColumn("active", F.lit(True)))
    rates = new.join(active, ["user_id", "day"], "full").groupBy("day").agg(
        F.count("new").alias("new"), F.count("active").alias("active"), F.count_if(F.col("new") & F.col("active")).alias("back"))
    rates = rates.select("day", F.when(F.col("active") > 0, pct("back", "new")).alias("rate"))
    value, week_ago = (F.max(F.when(F.col("day") == F.lit(d), F.col("rate"))) for d in days)
    return rates.agg(value.alias("value"), week_ago.alias("week_ago")).select(
        F.lit(service).alias("service"), "value", "week_ago",
        (F.lit(100.0) * F.try_divide(F.col("value") - F.col("week_ago"), F.col("week_ago"))).alias("change_pct"))


def both_day1_retention(feed_kpis: DataFrame, message_kpis: DataFrame) -> DataFrame:
    """Day-1 retention of both services, stacked."""
    return (day1_retention(feed_kpis, "feed", "new_users")
            .unionByName(day1_retention(message_kpis, "messages", "new_senders")))


def kpi_long(kpis: DataFrame, service: str, metrics: list[str]) -> DataFrame:
    """KPI rows as (service, metric, day, value) with values as doubles."""
    return (kpis.select("day", *[F.col(m).cast("double").alias(m) for m in metrics])
            .unpivot(ids=["day"], values=metrics, variableColumnName="metric", valueColumnName="value")
            .select(F.lit(service).alias("service"), "metric", "day", "value"))


def _metric_list(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    schema = T.StructType([T.StructField("service", T.StringType()),
                           T.StructField("metric", T.StringType()),
                           T.StructField("ord", T.IntegerType())])
    return spark.createDataFrame([(s, m, i) for i, (s, m) in enumerate(pairs)], schema)


def week_over_week(feed_kpis: DataFrame, message_kpis: DataFrame, overlap: DataFrame, day) -> DataFrame:
    """Each KPI on ``day`` against the same weekday a week before, from the rounded values."""
    d = as_date(day)
    week_ago = d - dt.timedelta(days=7)
    long = (kpi_long(feed_kpis, "feed", FEED_KPI_COLUMNS)
            .unionByName(kpi_long(message_kpis, "messages", MESSAGE_KPI_COLUMNS))
            .unionByName(kpi_long(overlap, "overlap", OVERLAP_COLUMNS))
            .where(F.col("day").isin(d, week_ago)))
    values = long.groupBy("service", "metric").agg(
        F.max(F.when(F.col("day") == F.lit(d), F.col("value"))).alias("value"),
        F.max(F.when(F.col("day") == F.lit(week_ago), F.col("value"))).alias("week_ago"))
    pairs = ([("feed", m) for m in FEED_KPI_COLUMNS] + [("messages", m) for m in MESSAGE_KPI_COLUMNS]
             + [("overlap", m) for m in OVERLAP_COLUMNS])
    spark = feed_kpis.sparkSession
    return (_metric_list(spark, pairs).join(values, ["service", "metric"], "left")
            .orderBy("ord")
            .select("service", "metric", "value", "week_ago",
                    (F.lit(100.0) * F.try_divide(F.col("value") - F.col("week_ago"), F.col("week_ago")))
                    .alias("change_pct")))


def stickiness(feed: DataFrame, messages: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Yesterday's active users over the sum of daily actives and over distinct users of the window.

    Each of ``feed`` and ``messages`` is the log itself or its user days.
    """
    lo, hi = _window(as_of, days)
    parts = []
    for service, df in (("feed", feed), ("messages", messages)):
        ud = active_days(df, lo, hi)
        parts.append(ud.agg(F.count_if(F.col("day") == F.lit(hi)).alias("dau"),
                            F.count(F.lit(1)).alias("dau_sum"),
                            F.count_distinct("user_id").alias("mau"))
                     .select(F.lit(service).alias("service"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("service", *[F.col(c).cast("long").alias(c) for c in ("dau", "dau_sum", "mau")],
                      pct("dau", "dau_sum").alias("stickiness"), pct("dau", "mau").alias("dau_over_mau"))


def service_user_days(feed: DataFrame, messages: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Distinct (user, day, service) over ``[as_of - days, as_of - 1]``; messages count senders.

    Each of ``feed`` and ``messages`` is the log itself or its user days.
    """
    lo, hi = _window(as_of, days)
    return (active_days(feed, lo, hi).withColumn("service", F.lit("feed"))
            .unionByName(active_days(messages, lo, hi).withColumn("service", F.lit("messages"))))


def service_overlap(user_days: DataFrame) -> DataFrame:
    """Per day: users of the feed only, of messages only, and of both."""
    per_user = user_days.groupBy("day", "user_id").agg(
        F.bool_or(F.col("service") == "feed").alias("f"),
        F.bool_or(F.col("service") == "messages").alias("m"))
    return per_user.groupBy("day").agg(
        F.count_if(F.col("f") & ~F.col("m")).cast("long").alias("feed_only"),
        F.count_if(~F.col("f") & F.col("m")).cast("long").alias("messages_only"),
        F.count_if(F.col("f") & F.col("m")).cast("long").alias("both"))


def period_overlay(feed_kpis: DataFrame, message_kpis: DataFrame, day, period: int = 7) -> DataFrame:
    """The last ``period`` days of every KPI beside the same weekdays one period earlier."""
    d = as_date(day)
    first = d - dt.timedelta(days=period - 1)
    long = (kpi_long(feed_kpis, "feed", FEED_KPI_COLUMNS)
            .unionByName(kpi_long(message_kpis, "messages", MESSAGE_KPI_COLUMNS)))
    thousands = (long.where(F.col("metric") == "messages")
                 .select("service", F.lit("messages_k").alias("metric"), "day",
                         (F.col("value") / 1000.0).alias("value")))
    long = long.unionByName(thousands).where(
        F.col("day").between(F.lit(first - dt.timedelta(days=period)), F.lit(d)))
    pairs = ([("feed", m) for m in FEED_KPI_COLUMNS]
             + [("messages", m) for m in MESSAGE_KPI_COLUMNS] + [("messages", "messages_k")])
    grid = _metric_list(feed_kpis.sparkSession, pairs).select(
        "service", "metric", "ord", F.explode(F.sequence(F.lit(first), F.lit(d))).alias("day"))
    cur, prev = long.alias("c"), long.alias("p")
    g = grid.alias("g")
    joined = (g.join(cur, (F.col("c.service") == F.col("g.service")) & (F.col("c.metric") == F.col("g.metric"))
                     & (F.col("c.day") == F.col("g.day")), "left")
              .join(prev, (F.col("p.service") == F.col("g.service")) & (F.col("p.metric") == F.col("g.metric"))
                    & (F.col("p.day") == F.date_sub(F.col("g.day"), period)), "left"))
    return joined.orderBy("g.ord", "g.day").select(
        F.col("g.service").alias("service"), F.col("g.metric").alias("metric"),
        F.col("g.day").alias("day"), F.date_format(F.col("g.day"), "MMM dd").alias("label"),
        F.col("c.value").alias("current"), F.col("p.value").alias("previous"))


def _number_text(col) -> F.Column:
    """A value as text: integers with '_' thousands separators, other numbers with 2 decimals."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.regexp_replace(F.format_number(c, 0), ",", "_")
    return (F.when(c.isNull(), F.lit("n/a"))
            .when(c == F.floor(c), whole)
            .otherwise(F.format_string("%.2f", c)))


def digest_line(metric, value, change) -> F.Column:
    """``metric: value (+x.xx% w/w)`` with 'n/a' for missing parts."""
    change_text = F.when(change.isNull(), F.lit("n/a")).otherwise(F.format_string("%+.2f%%", change))
    return F.concat(metric, F.lit(": "), _number_text(value), F.lit(" ("), change_text, F.lit(" w/w)"))


def kpi_report_rows(wow: DataFrame, stick: DataFrame) -> DataFrame:
    """Report rows (section, metric, value, week_ago, change_pct, line) from changes and stickiness."""
    changes = wow.select(F.col("service").alias("section"), "metric", "value", "week_ago", "change_pct")
    sticky = stick.select(F.col("service").alias("section"), F.lit("stickiness").alias("metric"),
                          F.col("stickiness").cast("double").alias("value"),
                          F.lit(None).cast("double").alias("week_ago"),
                          F.lit(None).cast("double").alias("change_pct"))
    rows = changes.unionByName(sticky)
    return rows.withColumn("line", digest_line(F.col("metric"), F.col("value"), F.col("change_pct")))


def kpi_digest(report_rows: DataFrame) -> DataFrame:
    """One text block per section: the section's lines joined in metric order."""
    return (report_rows.groupBy("section")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("metric", "line"))),
                                          lambda s: s["line"]), "\n").alias("text"),
                 F.count(F.lit(1)).alias("lines")))


# Reference SQL (DuckDB); {lo}, {hi} are the first and last day of the window.
FEED_DAILY_KPIS_SQL = """
WITH fs AS (SELECT user_id, min(CAST(time AS DATE)) AS first_day FROM feed_actions
            WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, CAST(time AS DATE) AS day FROM feed_actions
      WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND user_id IS NOT NULL),
d AS (
  SELECT day, count(DISTINCT user_id) AS dau,
    count(DISTINCT CASE WHEN fs.first_day = r.day THEN user_id END) AS new_users,
    count(DISTINCT CASE WHEN fs.first_day = r.day - 1 THEN user_id END) AS ret_1day,
    count(DISTINCT CASE WHEN lower(trim(country)) <> lower('{home}') THEN user_id END) AS foreign_users,
    count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
    count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS ads_users,
    count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS organic_users,
    count(DISTINCT CASE WHEN os = 'Android' THEN user_id END) AS android_users,
    count(DISTINCT CASE WHEN os = 'iOS' THEN user_id END) AS ios_users
  FROM r LEFT JOIN fs USING (user_id) GROUP BY day)
SELECT day, CAST(dau AS BIGINT) AS dau, CAST(new_users AS BIGINT) AS new_users,
  CAST(ret_1day AS BIGINT) AS ret_1day, CAST(foreign_users AS BIGINT) AS foreign_users,
  CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
  round_even(views / dau * 100, 0) / 100 AS views_per_user,
  round_even(likes / dau * 100, 0) / 100 AS likes_per_user,
  round_even(100.0 * likes / nullif(views, 0) * 100, 0) / 100 AS ctr_pct,
  CAST(posts AS BIGINT) AS posts, CAST(ads_users AS BIGINT) AS ads_users,
  CAST(organic_users AS BIGINT) AS organic_users, CAST(android_users AS BIGINT) AS android_users,
  CAST(ios_users AS BIGINT) AS ios_users,
  round_even(100.0 * ads_users / dau * 100, 0) / 100 AS ads_pct,
  round_even(100.0 * organic_users / dau * 100, 0) / 100 AS organic_pct,
  round_even(100.0 * android_users / dau * 100, 0) / 100 AS android_pct,
  round_even(100.0 * ios_users / dau * 100, 0) / 100 AS ios_pct
FROM d
"""

MESSAGE_DAILY_KPIS_SQL = """
WITH fs AS (SELECT user_id, min(CAST(time AS DATE)) AS first_day FROM message_actions
            WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, CAST(time AS DATE) AS day FROM message_actions
      WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'),
d AS (
  SELECT day, count(DISTINCT user_id) AS senders,
    count(DISTINCT CASE WHEN fs.first_day = r.day THEN user_id END) AS new_senders,
    count(DISTINCT CASE WHEN fs.first_day = r.day - 1 THEN user_id END) AS ret_1day,
    count(*) FILTER (WHERE user_id IS NOT NULL) AS messages,
    count(DISTINCT receiver_id) AS recipients,
    count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS ads_senders,
    count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS organic_senders,
    count(DISTINCT CASE WHEN os = 'Android' THEN user_id END) AS android_senders,
    count(DISTINCT CASE WHEN os = 'iOS' THEN user_id END) AS ios_senders
  FROM r LEFT JOIN fs USING (user_id) GROUP BY day)
SELECT day, CAST(senders AS BIGINT) AS senders, CAST(new_senders AS BIGINT) AS new_senders,
  CAST(ret_1day AS BIGINT) AS ret_1day, CAST(messages AS BIGINT) AS messages,
  round_even(messages / senders * 100, 0) / 100 AS messages_per_sender,
  CAST(recipients AS BIGINT) AS recipients,
  round_even(senders / nullif(recipients, 0) * 100, 0) / 100 AS senders_per_recipient,
  CAST(ads_senders AS BIGINT) AS ads_senders, CAST(organic_senders AS BIGINT) AS organic_senders,
  CAST(android_senders AS BIGINT) AS android_senders, CAST(ios_senders AS BIGINT) AS ios_senders,
  round_even(100.0 * ads_senders / senders * 100, 0) / 100 AS ads_pct,
  round_even(100.0 * organic_senders / senders * 100, 0) / 100 AS organic_pct,
  round_even(100.0 * android_senders / senders * 100, 0) / 100 AS android_pct,
  round_even(100.0 * ios_senders / senders * 100, 0) / 100 AS ios_pct
FROM d
"""

STICKINESS_SQL = """
WITH ud AS (
  SELECT DISTINCT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'messages', user_id, CAST(time AS DATE) FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND user_id IS NOT NULL),
s AS (SELECT service, count(*) FILTER (WHERE day = DATE '{hi}') AS dau, count(*) AS dau_sum,
             count(DISTINCT user_id) AS mau FROM ud GROUP BY service)
SELECT service, CAST(dau AS BIGINT) AS dau, CAST(dau_sum AS BIGINT) AS dau_sum, CAST(mau AS BIGINT) AS mau,
       round_even(100.0 * dau / nullif(dau_sum, 0) * 100, 0) / 100 AS stickiness,
       round_even(100.0 * dau / nullif(mau, 0) * 100, 0) / 100 AS dau_over_mau
FROM s
"""

SERVICE_USER_DAYS_SQL = """
SELECT DISTINCT user_id, CAST(time AS DATE) AS day, 'feed' AS service FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND user_id IS NOT NULL
UNION ALL
SELECT DISTINCT user_id, CAST(time AS DATE), 'messages' FROM message_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' AND user_id IS NOT NULL
"""

SERVICE_OVERLAP_SQL = f"""
WITH ud AS ({SERVICE_USER_DAYS_SQL}),
pu AS (SELECT day, user_id, bool_or(service = 'feed') AS f, bool_or(service = 'messages') AS m
       FROM ud GROUP BY day, user_id)
SELECT day, CAST(count(*) FILTER (WHERE f AND NOT m) AS BIGINT) AS feed_only,
       CAST(count(*) FILTER (WHERE m AND NOT f) AS BIGINT) AS messages_only,
       CAST(count(*) FILTER (WHERE f AND m) AS BIGINT) AS both
FROM pu GROUP BY day
"""
