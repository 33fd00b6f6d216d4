"""Jobs a scheduler runs: each builds one lazy plan, stores its result and returns it.

Stored results are replaced per run key (day, as_of, period), so reruns and
retries never duplicate rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.times import utc_literal
from pulseboard.functions.stats import welch_columns
from pulseboard.operators.activity import daily_dimension_mart
from pulseboard.operators.anomalies import alert_text, bucket_metrics, iqr_bands, metric_alerts, metric_series
from pulseboard.operators.common import as_date, as_timestamp
from pulseboard.operators.experiments import (arm_stats, bucketed_ratio, linearized_ratio, mann_whitney,
                                              mde_columns, proportion_test, smoothed_ratio, unit_metrics)
from pulseboard.operators.bootstrap import bootstrap_difference, bootstrap_mean, bootstrap_ratio
from pulseboard.operators.kpis import (digest_line, feed_daily_kpis, kpi_report_rows, message_daily_kpis,
                                       retention_change, service_overlap, service_user_days, stickiness, week_over_week)
from pulseboard.operators.profiles import impute_capped
from pulseboard.operators.rfm import rfm_segments
from pulseboard.operators.user_days import both_user_days
from pulseboard.session import checkpoint_root, stored
from pulseboard.sources.sinks import overwrite_partition, read_partition, register_partitioned_table

MART_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()), T.StructField("dimension_value", T.StringType()),
    *[T.StructField(m, T.LongType()) for m in ("views", "likes", "messages_received", "messages_sent",
                                               "users_received", "users_sent")]])

ALERT_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()), T.StructField("metric", T.StringType()),
    T.StructField("bucket", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("previous", T.DoubleType()), T.StructField("deviation_pct", T.DoubleType()),
    T.StructField("text", T.StringType())])

REPORT_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("section", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("week_ago", T.DoubleType()), T.StructField("change_pct", T.DoubleType()),
    T.StructField("line", T.StringType())])

RETENTION_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("service", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("week_ago", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()), T.StructField("line", T.StringType())])

SEGMENT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DecimalType(38, 4)),
    T.StructField("r_score", T.IntegerType()), T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()), T.StructField("rfm_code", T.StringType()),
    T.StructField("lifecycle", T.StringType())])

TEST_RESULT_COLUMNS = ["n_control", "n_treatment", "statistic", "p_value", "effect", "significant"]


def daily_activity_mart_load(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of,
                             location: str, table: str | None = None) -> DataFrame:
    """Build the activity mart of the day before ``as_of``, store it as that day's partition, read it back.

    The table at ``location`` is partitioned by ``event_date``; only the
    partition of that day is rewritten, so a rerun replaces it and other days
    stay untouched.  A day without activity leaves an empty partition.  With
    ``table`` the location is also registered in the catalog under that name
    (created if absent, partitions recovered after the write).
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    mart = daily_dimension_mart(feed, messages, day).drop("event_date")
    overwrite_partition(mart.select(*MART_SCHEMA.fieldNames()), location, "event_date", day)
    if table:
        register_partitioned_table(spark, table, location, MART_SCHEMA, "event_date", T.DateType())
    back = read_partition(spark, location, MART_SCHEMA, "event_date", day, T.DateType())
    return back.select("event_date", *MART_SCHEMA.fieldNames())


def metric_alert_run(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, outbox: str) -> DataFrame:
    """One monitoring cycle: buckets since yesterday's midnight, IQR bands, alerts for the latest bucket.

    Alert rows go to the ``outbox`` table partitioned by run; a rerun of the
    same ``as_of`` replaces its rows.
    """
    ts = as_timestamp(as_of)
    bands = iqr_bands(metric_series(bucket_metrics(feed, messages, ts)))
    alerts = metric_alerts(bands, latest_only=True).where(F.col("value").isNotNull())
    rows = alerts.select(utc_literal(ts).alias("as_of"), "metric", "bucket", "value", "lower", "upper", "previous",
                         "deviation_pct",
                         alert_text(F.col("metric"), F.col("value"), F.col("deviation_pct")).alias("text"))
    overwrite_partition(rows, outbox, "run", ts)
    return read_partition(spark, outbox, ALERT_SCHEMA, "run", ts).select(*ALERT_SCHEMA.fieldNames())


FIRST_SEEN_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("first_day", T.DateType())])


def update_first_seen_store(spark: SparkSession, events: DataFrame, location: str, through_day) -> DataFrame:
    """Merge events up to ``through_day`` into the first-seen table at ``location``; return ``user_id, first_day``.

    The table holds one row per user, partitioned by ``first_day``.  ``events`` is the whole log, or
    only the rows that arrived since the last run, of whatever age: each user keeps the earliest day
    ever seen, so late rows count however late they are, and running an older day again changes
    nothing.  Only the days that gain or lose a user are rewritten.
    """
    end = as_date(through_day) + dt.timedelta(days=1)
    fresh = (events.where(F.col("user_id").isNotNull() & (F.col("time") < utc_literal(end)))
             .groupBy("user_id").agg(F.min(F.to_date("time")).alias("first_day")))
    try:
        stored = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(location)
    except Exception as err:  # first run: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        stored = spark.createDataFrame([], FIRST_SEEN_SCHEMA)
    old = stored.select("user_id", F.col("first_day").alias("old_day"))
    # Stored in the shared folder before the partitions they were read from are replaced.
    checkpoint_root(spark)
    merged = (fresh.join(old, "user_id", "full")
              .select("user_id", F.least("first_day", "old_day").alias("first_day"), "old_day").checkpoint(eager=True))
    moved = merged.where(~F.col("first_day").eqNullSafe(F.col("old_day")))
    changed = moved.select(F.explode(F.array("first_day", "old_day")).alias("first_day")).where("first_day is not null").distinct()
    days = {row["first_day"] for row in changed.collect()}
    rows = merged.join(F.broadcast(changed), "first_day", "left_semi").select("user_id", "first_day")
    present = {row["first_day"] for row in rows.select("first_day").distinct().collect()}
    if present:
        (rows.repartition("first_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("first_day").parquet(location))
    for day in days - present:
        overwrite_partition(spark.createDataFrame([], T.StructType([FIRST_SEEN_SCHEMA["user_id"]])), location, "first_day", day)
    return spark.read.schema(FIRST_SEEN_SCHEMA).parquet(location)


def daily_report_rows(feed: DataFrame, messages: DataFrame, as_of, user_days: DataFrame | None = None,
                      feed_first: DataFrame | None = None, message_first: DataFrame | None = None) -> DataFrame:
    """Report rows for the day before ``as_of``: KPI changes by section, plus stickiness.

    ``user_days`` is the stored table of :func:`pulseboard.plans.loads.user_day_load`; without it user
    days are worked out from both logs, once for all KPIs.  Beside that, each log is read for 8 days, for
    its posts or recipients.  ``feed_first`` and ``message_first`` replace the first days known
    from the user days (see :func:`update_first_seen_store`).
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    if user_days is None:
        user_days = stored(both_user_days(feed, messages), "user-days")
    days = {service: user_days.where(F.col("service") == service) for service in ("feed", "messages")}
    feed_k = feed_daily_kpis(feed, as_of, 8, first=feed_first, user_days=user_days)
    msg_k = message_daily_kpis(messages, as_of, 8, first=message_first, user_days=user_days)
    overlap = service_overlap(service_user_days(days["feed"], days["messages"], as_of, 8))
    wow = week_over_week(feed_k, msg_k, overlap, day)
    return kpi_report_rows(wow, stickiness(days["feed"], days["messages"], as_of))


def daily_report_run(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, outbox: str,
                     first_seen: str | None = None, user_days: DataFrame | None = None) -> DataFrame:
    """Daily KPI report written to an outbox partition per ``as_of`` and read back.

    With ``user_days`` (see :func:`daily_report_rows`) only the days of the report are read from the
    logs.  With ``first_seen`` (a folder), each log's first-seen table is kept under it and brought up
    to the report day, and the KPIs use it.
    """
    d = as_date(as_of)
    firsts = {}
    if first_seen:
        last = d - dt.timedelta(days=1)
        base = first_seen.rstrip("/")
        firsts = {"feed_first": update_first_seen_store(spark, feed, f"{base}/feed", last),
                  "message_first": update_first_seen_store(spark, messages, f"{base}/messages", last)}
    rows = daily_report_rows(feed, messages, d, user_days, **firsts).select(
        F.lit(d).alias("as_of"), "section", "metric", "value", "week_ago", "change_pct", "line")
    overwrite_partition(rows, outbox, "run", d)
    return read_partition(spark, outbox, REPORT_SCHEMA, "run", d).select(*REPORT_SCHEMA.fieldNames())


def retention_report_run(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, outbox: str) -> DataFrame:
    """Day-1 retention of both services on the day before ``as_of``, with its weekly change, as stored report lines."""
    d = as_date(as_of)
    day = d - dt.timedelta(days=1)
    rows = retention_change(feed, "feed", day).unionByName(retention_change(messages, "messages", day))
    line = digest_line(F.lit("day-1 retention, %"), F.col("value"), F.col("change_pct")).alias("line")
    overwrite_partition(rows.select(F.lit(d).alias("as_of"), "*", line), outbox, "run", d)
    return read_partition(spark, outbox, RETENTION_SCHEMA, "run", d).select(*RETENTION_SCHEMA.fieldNames())


def rfm_segmentation_run(spark: SparkSession, lines: DataFrame, start, end, location: str) -> DataFrame:
    """Segment customers of ``[start, end)`` and store the result as the period's partition."""
    period = f"{as_timestamp(start):%Y%m%dT%H%M%S}_{as_timestamp(end):%Y%m%dT%H%M%S}"
    seg = rfm_segments(lines, start, end).select(*SEGMENT_SCHEMA.fieldNames())
    overwrite_partition(seg, location, "period", period)
    return read_partition(spark, location, SEGMENT_SCHEMA, "period", period).select(*SEGMENT_SCHEMA.fieldNames())


def _observations(df: DataFrame, test: str, arm: str, value) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(test).alias("test"), F.col(arm).cast("string").alias("arm"),
                     v.cast("double").alias("value"))


def _test_rows(obs: DataFrame, control: str, treatment: str, welch_tests, rank_tests,
               key: str = "test") -> DataFrame:
    """Welch rows for ``welch_tests`` and Mann-Whitney rows for ``rank_tests`` from long observations."""
    stats = arm_stats(obs, "arm", "value", control, treatment, by=[key])
    w = welch_columns("n_control", "mean_control", "var_control", "n_treatment", "mean_treatment",
                      "var_treatment")
    effect = (F.col("mean_treatment") - F.col("mean_control")).alias("effect")
    welch = (stats.where(F.col(key).isin(*welch_tests))
             .select(F.concat(F.col(key), F.lit("_welch")).alias("method"),
                     F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
                     w["t"].alias("statistic"), w["p_value"].alias("p_value"), effect))
    mw = mann_whitney(obs.where(F.col(key).isin(*rank_tests)), "arm", "value", control, treatment, by=[key])
    means = stats.select(key, effect)
    rank = (mw.join(means, key, "left")
            .select(F.concat(F.col(key), F.lit("_mannwhitney")).alias("method"), "n_control", "n_treatment",
                    F.col("u").alias("statistic"), "p_value", "effect"))
    return welch.unionByName(rank).withColumn("significant", F.col("p_value") < 0.05)


def _reused(df: DataFrame) -> DataFrame:
    """Checkpoint a result that several branches of one plan read, so the log is scanned once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ctr_experiment_run(feed: DataFrame, start, end, control: int = 1, treatment: int = 2) -> DataFrame:
    """CTR experiment: Welch and rank tests on per-user CTR, smoothed CTR, bucket CTR and linearized likes.

    The per-user units feed five tests; they are aggregated from the log once
    and checkpointed, instead of once per test.
    """
    units = _reused(unit_metrics(feed, start, end, arms=(control, treatment)))
    obs = (_observations(units.where(F.col("ctr").isNotNull()), "ctr", "exp_group", "ctr")
           .unionByName(_observations(smoothed_ratio(units).where(F.col("smoothed_ctr").isNotNull()),
                                      "smoothed", "exp_group", "smoothed_ctr"))
           .unionByName(_observations(bucketed_ratio(units).where(F.col("bucket_ctr").isNotNull()),
                                      "bucket", "exp_group", "bucket_ctr"))
           .unionByName(_observations(linearized_ratio(units, control, treatment), "linearized",
                                      "exp_group", "linearized")))
    return _test_rows(obs, str(control), str(treatment), ["ctr", "smoothed", "bucket", "linearized"],
                      ["ctr", "bucket"]).select("method", *TEST_RESULT_COLUMNS)


def game_experiment_run(players: DataFrame, control: str = "gate_30", treatment: str = "gate_40") -> DataFrame:
    """Game experiment: rounds (Welch, rank), log rounds (Welch), day-1 and day-7 retention (z-test)."""
    obs = (_observations(players, "sum_gamerounds", "version", "sum_gamerounds")
           .unionByName(_observations(players, "log_gamerounds", "version",
                                      F.log1p(F.col("sum_gamerounds").cast("double")))))
    tests = _test_rows(obs, control, treatment, ["sum_gamerounds", "log_gamerounds"], ["sum_gamerounds"])
    tests = tests.select(F.regexp_extract("method", r"^(.*)_(welch|mannwhitney)$", 1).alias("metric"),
                         F.regexp_extract("method", r"^(.*)_(welch|mannwhitney)$", 2).alias("method"),
                         *TEST_RESULT_COLUMNS)
    props = proportion_test(players, "version", ["retention_1", "retention_7"], control, treatment).select(
        F.col("flag").alias("metric"), F.lit("proportion_z").alias("method"), "n_control", "n_treatment",
        F.col("z").alias("statistic"), "p_value",
        (F.col("rate_treatment") - F.col("rate_control")).alias("effect")
    ).withColumn("significant", F.col("p_value") < 0.05)
    return tests.unionByName(props)


def revenue_experiment_run(rows: DataFrame, control: str = "control", treatment: str = "variant",
                           arm: str = "VARIANT_NAME", revenue: str = "REVENUE") -> DataFrame:
    """Revenue experiment: z-test on conversion, Welch and rank tests on revenue over all rows and payers."""
    valid = rows.where(F.col(revenue).isNotNull() & F.col(arm).isin(control, treatment))
    payers = valid.where(F.col(revenue) != 0)
    obs = (_observations(valid, "revenue", arm, revenue)
           .unionByName(_observations(payers, "payer", arm, revenue)))
    tests = _test_rows(obs, control, treatment, ["revenue", "payer"], ["revenue", "payer"])
    flagged = valid.withColumn("_payer", F.col(revenue) != 0)
    conv = proportion_test(flagged, arm, ["_payer"], control, treatment).select(
        F.lit("conversion_z").alias("method"), "n_control", "n_treatment", F.col("z").alias("statistic"),
        "p_value", (F.col("rate_treatment") - F.col("rate_control")).alias("effect")
    ).withColumn("significant", F.col("p_value") < 0.05)
    return conv.unionByName(tests.select("method", *TEST_RESULT_COLUMNS))


def card_trial_report(trials: DataFrame, cap: int = 100) -> DataFrame:
    """Per outcome and in total: trials, share, mean imputed rounds, capped rows; Welch p of 1 vs 2 on the total row."""
    imp = impute_capped(trials, "rounds", cap)
    per = imp.groupBy("outcome").agg(F.count(F.lit(1)).alias("trials"), F.avg("rounds_imputed").alias("mean_rounds"),
                                     F.count_if("capped").alias("capped"))
    tot = imp.agg(F.count(F.lit(1)).alias("trials"), F.avg("rounds_imputed").alias("mean_rounds"),
                  F.count_if("capped").alias("capped"),
                  F.count(F.when(F.col("outcome") == 1, F.col("rounds_imputed"))).alias("_n1"),
                  F.count(F.when(F.col("outcome") == 2, F.col("rounds_imputed"))).alias("_n2"),
                  F.avg(F.when(F.col("outcome") == 1, F.col("rounds_imputed"))).alias("_m1"),
                  F.avg(F.when(F.col("outcome") == 2, F.col("rounds_imputed"))).alias("_m2"),
                  F.var_samp(F.when(F.col("outcome") == 1, F.col("rounds_imputed"))).alias("_v1"),
                  F.var_samp(F.when(F.col("outcome") == 2, F.col("rounds_imputed"))).alias("_v2"))
    w = welch_columns("_n1", "_m1", "_v1", "_n2", "_m2", "_v2")
    total = tot.select(F.lit(None).cast("int").alias("outcome"), "trials", "mean_rounds", "capped",
                       w["p_value"].alias("welch_p"))
    rows = per.select("outcome", "trials", "mean_rounds", "capped",
                      F.lit(None).cast("double").alias("welch_p")).unionByName(total)
    all_trials = tot.select(F.col("trials").alias("_all"))
    return (rows.crossJoin(F.broadcast(all_trials))
            .select(F.col("outcome").cast("int"), F.col("trials").cast("long"),
                    (F.lit(100.0) * F.col("trials") / F.col("_all")).alias("share_pct"),
                    "mean_rounds", F.col("capped").cast("long"), "welch_p"))


def experiment_scorecard(feed: DataFrame, players: DataFrame, revenue_rows: DataFrame, ctr_start, ctr_end,
                         alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """One pass over many experiments and metrics: sizes, means, effect, Welch and rank p-values, MDE.

    All observations are stacked as (experiment, metric, arm, value) so every
    statistic is one grouped aggregation keyed by (experiment, metric).
    """
    units = _reused(unit_metrics(feed, ctr_start, ctr_end, arms=(1, 2)))

    def obs(df, experiment, arm, value, metric, control, treatment):
        a = F.col(arm)
        side = F.when(a == F.lit(control), F.lit("control")).when(a == F.lit(treatment), F.lit("treatment"))
        v = F.col(value).cast("int") if dict(df.dtypes).get(value) == "boolean" else F.col(value)
        return df.select(F.lit(experiment).alias("experiment"), F.lit(metric).alias("metric"),
                         side.alias("arm"), v.cast("double").alias("value")).where(F.col("arm").isNotNull())

    stacked = None
    specs = [(units, "ctr", "exp_group", m, 1, 2) for m in ("likes", "views", "ctr")]
    specs += [(players, "game", "version", m, "gate_30", "gate_40")
              for m in ("sum_gamerounds", "retention_1", "retention_7")]
    specs += [(revenue_rows, "revenue", "VARIANT_NAME", "REVENUE", "control", "variant")]
    for df, exp, arm, metric, c, t in specs:
        part = obs(df, exp, arm, metric, metric, c, t)
        stacked = part if stacked is None else stacked.unionByName(part)
    keys = ["experiment", "metric"]
    stats = arm_stats(stacked, "arm", "value", "control", "treatment", by=keys)
    w = welch_columns("n_control", "mean_control", "var_control", "n_treatment", "mean_treatment",
                      "var_treatment")
    mde = mde_columns("n_control", "n_treatment", alpha=alpha, power=power)
    mw = mann_whitney(stacked, "arm", "value", "control", "treatment", by=keys).select(*keys, F.col("p_value").alias("mw_p"))
    return (stats.join(mw, keys, "left")
            .select(*keys, F.col("n_control").cast("long"), F.col("n_treatment").cast("long"), "mean_control",
                    "mean_treatment", (F.col("mean_treatment") - F.col("mean_control")).alias("effect"),
                    w["p_value"].alias("welch_p"), "mw_p", mde["effect_size_d"].alias("mde_d")))


def experiment_bootstrap_run(game: DataFrame, ctr_units: DataFrame, reps: int, seed: int) -> DataFrame:
    """Bootstrap intervals of treatment minus control: retention and log rounds of the game, and overall CTR.

    ``game`` has one row per unit; ``ctr_units`` has likes and views per user of experiment groups 1
    (control) and 2 (treatment).
    """
    metrics = {"retention_1": F.col("retention_1").cast("int").cast("double"),
               "retention_7": F.col("retention_7").cast("int").cast("double"),
               "log_gamerounds": F.log1p(F.col("sum_gamerounds").cast("double"))}
    arm = F.when(F.col("version") == "gate_30", "control").when(F.col("version") == "gate_40", "treatment")
    units = (game.withColumn("arm", arm).where("arm is not null").select("arm", *[c.alias(m) for m, c in metrics.items()])
             .unpivot(["arm"], [*metrics], "metric", "value"))
    ctr = ctr_units.withColumn("arm", F.when(F.col("exp_group") == 1, "control").when(F.col("exp_group") == 2, "treatment"))
    ctr = ctr.where("arm is not null").withColumn("metric", F.lit("ctr"))
    replicates = (bootstrap_mean(units, "arm", "value", reps, seed, by=["metric"])
                  .unionByName(bootstrap_ratio(ctr, "arm", "likes", "views", reps, seed, by=["metric"])))
    intervals = bootstrap_difference(replicates, "arm", "control", "treatment", by=["metric"]).drop("reps")

    is_c, is_t = F.col("arm") == "control", F.col("arm") == "treatment"
    sizes = [F.count_if(is_c & F.col("_x").isNotNull()).alias("n_control"), F.count_if(is_t & F.col("_x").isNotNull()).alias("n_treatment")]
    of = lambda condition, column: F.sum(F.when(condition, F.col(column)))
    means = units.withColumn("_x", F.col("value")).groupBy("metric").agg(
        *sizes, (F.avg(F.when(is_t, F.col("_x"))) - F.avg(F.when(is_c, F.col("_x")))).alias("effect"))
    ratios = ctr.withColumn("_x", F.col("user_id")).groupBy("metric").agg(
        *sizes, (F.try_divide(of(is_t, "likes"), of(is_t, "views")) - F.try_divide(of(is_c, "likes"), of(is_c, "views"))).alias("effect"))
    return means.unionByName(ratios).join(intervals, "metric")
