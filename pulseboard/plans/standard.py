"""Standard runs of every operator over a data folder, one function per report.

Each function takes ``(spark, data_dir)``: ``data_dir`` holds the input
tables as ``<name>.parquet``.  Dates default to the sample calendar of the
bundled tables (activity from February to April 2024, invoices from December
2022 to December 2024) and can be overridden by keyword.  Job outputs (mart,
outboxes, bucket store, stream checkpoints) live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import activity, anomalies, bootstrap, cohorts, engagement, experiments, kpis, profiles
from pulseboard.operators import quality, rfm, sampling, sessions
from pulseboard.operators.user_days import both_user_days
from pulseboard.plans import jobs, loads
from pulseboard.session import fresh_dir, shared_dir, stored
from pulseboard.sources.tables import read_event_range as _read_event_range
from pulseboard.sources.tables import read_named, table_path
from pulseboard.streaming import monitor

AS_OF = dt.date(2024, 4, 21)             # daily jobs report on the day before: 2024-04-20
DAY = dt.date(2024, 4, 20)
ALERT_AS_OF = dt.datetime(2024, 4, 25, 20, 15)
COHORT_START, COHORT_END = dt.date(2024, 4, 1), dt.date(2024, 4, 14)
RFM_START, RFM_END = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
RANGE_START, RANGE_END = dt.datetime(2024, 4, 20), dt.datetime(2024, 4, 21)
SURVIVAL_START, SURVIVAL_END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
SEED = 20240401


def _feed(spark, d):
    return read_named(spark, d, "feed_actions")


def _messages(spark, d):
    return read_named(spark, d, "message_actions")


def _retail(spark, d):
    return read_named(spark, d, "retail_lines")


def _game(spark, d):
    return read_named(spark, d, "game_players")


def _revenue(spark, d):
    return read_named(spark, d, "revenue_rows")


def _trials(spark, d):
    return read_named(spark, d, "card_trials")


def _home(spark: SparkSession, data_dir: str, job: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return shared_dir(spark, "pulseboard", job, tag)


# --- activity mart ---------------------------------------------------------------------------

def feed_user_activity(spark, data_dir, day=DAY):
    return activity.feed_user_activity(_feed(spark, data_dir), day)


def message_user_activity(spark, data_dir, day=DAY):
    return activity.message_user_activity(_messages(spark, data_dir), day)


def user_activity_profile(spark, data_dir, day=DAY):
    return activity.user_activity_profile(_feed(spark, data_dir), _messages(spark, data_dir), day)


def dimension_mart(spark, data_dir, day=DAY):
    return activity.daily_dimension_mart(_feed(spark, data_dir), _messages(spark, data_dir), day)


def daily_activity_mart_load(spark, data_dir, as_of=AS_OF, location=None, table=None):
    if location is None:
        location = _home(spark, data_dir, "activity_mart")
        table = table or "activity_mart_" + location.rsplit("/", 1)[-1]
    return jobs.daily_activity_mart_load(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of,
                                         location, table)


# --- cohorts ---------------------------------------------------------------------------------

def first_seen(spark, data_dir):
    return cohorts.first_seen(_feed(spark, data_dir))


def cohort_retention(spark, data_dir, start=COHORT_START, end=COHORT_END, horizon=14):
    return cohorts.cohort_retention(_feed(spark, data_dir), start, end, horizon)


def retention_matrix(spark, data_dir, start=COHORT_START, end=COHORT_END, horizon=14):
    return cohorts.retention_matrix(cohort_retention(spark, data_dir, start, end, horizon), horizon)


def weekly_cohort_audience(spark, data_dir):
    return cohorts.weekly_cohort_audience(_feed(spark, data_dir))


def weekly_audience_flow(spark, data_dir):
    return cohorts.weekly_audience_flow(_feed(spark, data_dir))


# --- KPI report ------------------------------------------------------------------------------

def feed_daily_kpis(spark, data_dir, as_of=AS_OF, days=30):
    return kpis.feed_daily_kpis(_feed(spark, data_dir), as_of, days)


def message_daily_kpis(spark, data_dir, as_of=AS_OF, days=30):
    return kpis.message_daily_kpis(_messages(spark, data_dir), as_of, days)


def day1_retention(spark, data_dir, as_of=AS_OF):
    return kpis.both_day1_retention(feed_daily_kpis(spark, data_dir, as_of),
                                    message_daily_kpis(spark, data_dir, as_of))


def service_user_days(spark, data_dir, as_of=AS_OF):
    return kpis.service_user_days(_feed(spark, data_dir), _messages(spark, data_dir), as_of, 14)


def service_overlap(spark, data_dir, as_of=AS_OF):
    return kpis.service_overlap(service_user_days(spark, data_dir, as_of))


def week_over_week(spark, data_dir, as_of=AS_OF):
    day = as_of - dt.timedelta(days=1)
    feed, messages = _feed(spark, data_dir), _messages(spark, data_dir)
    days = stored(both_user_days(feed, messages), "user-days")
    active = kpis.service_user_days(*(days.where(F.col("service") == s) for s in ("feed", "messages")), as_of, 8)
    return kpis.week_over_week(kpis.feed_daily_kpis(feed, as_of, 8, user_days=days),
                               kpis.message_daily_kpis(messages, as_of, 8, user_days=days), kpis.service_overlap(active), day)


def stickiness(spark, data_dir, as_of=AS_OF):
    return kpis.stickiness(_feed(spark, data_dir), _messages(spark, data_dir), as_of)


def period_overlay(spark, data_dir, as_of=AS_OF):
    day = as_of - dt.timedelta(days=1)
    feed, messages = _feed(spark, data_dir), _messages(spark, data_dir)
    days = stored(both_user_days(feed, messages), "user-days")
    current = [stored(k, "kpis") for k in (kpis.feed_daily_kpis(feed, as_of, 14, user_days=days),
                                           kpis.message_daily_kpis(messages, as_of, 14, user_days=days))]
    return kpis.period_overlay(*current, day)


def kpi_digest(spark, data_dir, as_of=AS_OF):
    return kpis.kpi_digest(jobs.daily_report_rows(_feed(spark, data_dir), _messages(spark, data_dir), as_of))


def user_day_load(spark, data_dir, location=None):
    return loads.user_day_load(spark, table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions"),
                               location or _home(spark, data_dir, "user_days"))


def daily_report_run(spark, data_dir, as_of=AS_OF, outbox=None, user_days=None):
    outbox = outbox or _home(spark, data_dir, "report_outbox")
    return jobs.daily_report_run(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of, outbox,
                                 user_days=user_day_load(spark, data_dir, user_days))


def retention_report_run(spark, data_dir, as_of=AS_OF, outbox=None):
    outbox = outbox or _home(spark, data_dir, "retention_outbox")
    return jobs.retention_report_run(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of, outbox)


def app_session_report(spark, data_dir, gap_minutes=30):
    return sessions.session_report(_feed(spark, data_dir), _messages(spark, data_dir), gap_minutes)


# --- feed engagement --------------------------------------------------------------------------

def hourly_activity_profile(spark, data_dir):
    return engagement.hourly_activity_profile(_feed(spark, data_dir))


def post_popularity(spark, data_dir):
    return engagement.post_popularity(_feed(spark, data_dir))


def user_segments_by_activity(spark, data_dir):
    return engagement.user_segments_by_activity(_feed(spark, data_dir))


def source_survival_curve(spark, data_dir, start=SURVIVAL_START, end=SURVIVAL_END):
    return engagement.source_survival_curve(_feed(spark, data_dir), start, end)


def message_reciprocity(spark, data_dir):
    return engagement.message_reciprocity(_messages(spark, data_dir))


def activity_drop_breakdown(spark, data_dir, day=DAY, lag_days=7):
    return engagement.activity_drop_breakdown(_feed(spark, data_dir), day, lag_days=lag_days)


# --- anomalies -------------------------------------------------------------------------------

def bucket_metrics(spark, data_dir, as_of=ALERT_AS_OF):
    return anomalies.bucket_metrics(_feed(spark, data_dir), _messages(spark, data_dir), as_of)


def iqr_bands(spark, data_dir, as_of=ALERT_AS_OF):
    return anomalies.iqr_bands(anomalies.metric_series(bucket_metrics(spark, data_dir, as_of)))


def metric_alerts(spark, data_dir, as_of=ALERT_AS_OF, latest_only=True):
    return anomalies.metric_alerts(iqr_bands(spark, data_dir, as_of), latest_only)


def metric_alert_run(spark, data_dir, as_of=ALERT_AS_OF, outbox=None):
    outbox = outbox or _home(spark, data_dir, "alert_outbox")
    return jobs.metric_alert_run(spark, _feed(spark, data_dir), _messages(spark, data_dir), as_of, outbox)


def backfill_buckets(spark, data_dir, start=dt.datetime(2024, 4, 25), end=dt.datetime(2024, 4, 26), store=None):
    store = store or _home(spark, data_dir, "bucket_store")
    return anomalies.backfill_buckets(spark, _feed(spark, data_dir), _messages(spark, data_dir), start, end, store)


def _stream_paths(data_dir):
    # A glob matching exactly one table file: file streams read folders or globs.
    feed = table_path(data_dir, "feed_actions")
    messages = table_path(data_dir, "message_actions")
    return feed[:-1] + "[" + feed[-1] + "]", messages[:-1] + "[" + messages[-1] + "]"


def stream_bucket_metrics(spark, data_dir, lateness="120 days"):
    home = fresh_dir(spark, "pulseboard/stream_buckets/run")
    feed, messages = _stream_paths(data_dir)
    return monitor.stream_bucket_metrics(spark, feed, messages, f"{home}/store", f"{home}/checkpoint", lateness)


def stream_alerts(spark, data_dir, lateness="1 hour"):
    home = fresh_dir(spark, "pulseboard/stream_alerts/run")
    feed, messages = _stream_paths(data_dir)
    q = monitor.stream_alerts(spark, feed, messages, f"{home}/store", f"{home}/outbox", f"{home}/checkpoint",
                              lateness)
    q.awaitTermination()
    return monitor.read_stream_alerts(spark, f"{home}/outbox")


def stream_alert_run(spark, data_dir, lateness="1 hour"):
    """The alert stream run twice on one checkpoint (a restart): the second run finds nothing new."""
    home = fresh_dir(spark, "pulseboard/stream_alert_run/run")
    feed, messages = _stream_paths(data_dir)
    for _ in range(2):
        q = monitor.stream_alerts(spark, feed, messages, f"{home}/store", f"{home}/outbox",
                                  f"{home}/checkpoint", lateness)
        q.awaitTermination()
    stored = anomalies.read_bucket_store(spark, f"{home}/store").select("bucket")
    alerts = monitor.read_stream_alerts(spark, f"{home}/outbox")
    return (stored.join(alerts, "bucket", "left")
            .groupBy("bucket").agg(F.count("metric").alias("alerts"),
                                   F.array_sort(F.collect_list("metric")).alias("metrics")))


# --- RFM -------------------------------------------------------------------------------------

def clean_transactions(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.clean_transactions(_retail(spark, data_dir), start, end)


def rfm_features(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.rfm_features(clean_transactions(spark, data_dir, start, end))


def rfm_scores(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.rfm_scores(rfm_features(spark, data_dir, start, end))


def rfm_band_profile(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.rfm_band_profile(rfm_features(spark, data_dir, start, end))


def rfm_segment_sizes(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.rfm_segment_sizes(rfm_scores(spark, data_dir, start, end))


def rfm_lifecycle(spark, data_dir, start=RFM_START, end=RFM_END):
    return rfm.rfm_lifecycle(rfm_scores(spark, data_dir, start, end))


def rfm_segmentation_run(spark, data_dir, start=RFM_START, end=RFM_END, location=None):
    location = location or _home(spark, data_dir, "rfm_segments")
    return jobs.rfm_segmentation_run(spark, _retail(spark, data_dir), start, end, location)


def invoice_line_profile(spark, data_dir):
    return quality.invoice_line_profile(_retail(spark, data_dir))


def describe_exact(spark, data_dir):
    return profiles.describe_exact(_retail(spark, data_dir), ["quantity", "price"], ["country"],
                                   range_only=["invoice_date"])


# --- profiles of trials and revenue ----------------------------------------------------------

def histogram(spark, data_dir, bins=20):
    return profiles.histogram(_trials(spark, data_dir), "rounds", ["outcome"], bins=bins)


def density(spark, data_dir, grid=200):
    return profiles.density(_revenue(spark, data_dir), "REVENUE", "VARIANT_NAME", grid)


def top_values(spark, data_dir, k=5):
    return profiles.top_values(_revenue(spark, data_dir), "REVENUE", "VARIANT_NAME", k)


def tail_split(spark, data_dir, cutoff=99):
    return profiles.tail_split(_trials(spark, data_dir), "rounds", "outcome", cutoff)


def impute_capped(spark, data_dir, cap=100):
    return profiles.impute_capped(_trials(spark, data_dir), "rounds", cap).select(
        "trial_id", "outcome", "rounds", "rounds_imputed", "capped")


def outcome_summary(spark, data_dir):
    return profiles.outcome_summary(_trials(spark, data_dir))


def card_trial_report(spark, data_dir, cap=100):
    return jobs.card_trial_report(_trials(spark, data_dir), cap)


def event_log_quality(spark, data_dir):
    logs = {"feed_actions": quality.with_file_position(_feed(spark, data_dir)),
            "message_actions": quality.with_file_position(_messages(spark, data_dir))}
    return quality.event_log_quality(logs)


def read_event_range(spark, data_dir, start=RANGE_START, end=RANGE_END):
    return _read_event_range(spark, table_path(data_dir, "feed_actions"), start, end)


# --- experiments -----------------------------------------------------------------------------

def unit_metrics(spark, data_dir, start=None, end=None, arms=(0, 1, 2, 3)):
    return experiments.unit_metrics(_feed(spark, data_dir), start, end, arms)


def arm_summary(spark, data_dir):
    return experiments.arm_summary(_game(spark, data_dir), "version", "gate_30", "gate_40",
                                   ["sum_gamerounds", "retention_1", "retention_7"], "userid")


def conversion_summary(spark, data_dir):
    return experiments.conversion_summary(_revenue(spark, data_dir), "VARIANT_NAME", "REVENUE")


def welch_t_test(spark, data_dir):
    return experiments.welch_t_test(_game(spark, data_dir), "version", "sum_gamerounds", "gate_30", "gate_40")


def mann_whitney(spark, data_dir):
    return experiments.mann_whitney(_game(spark, data_dir), "version", "sum_gamerounds", "gate_30", "gate_40") \
        .select("n_control", "n_treatment", "u", "z", "p_value", "significant")


# The splitter is checked on groups 2 and 3.  In the bundled tables group 2 also carries the CTR
# treatment, so the check reports it; groups 0 and 3 form an untreated pair (arms=(0, 3)).
AA_ARMS = (2, 3)


def aa_test(spark, data_dir, k=500, reps=10000, seed=SEED, arms=AA_ARMS):
    units = unit_metrics(spark, data_dir, arms=arms)
    return sampling.aa_test(units, "exp_group", "ctr", arms, ["user_id"], k, reps, seed)


def aa_false_positive_rate(spark, data_dir, alpha=0.05):
    return sampling.aa_false_positive_rate(aa_test(spark, data_dir), alpha)


def smoothed_ratio(spark, data_dir, alpha=5.0):
    return experiments.smoothed_ratio(unit_metrics(spark, data_dir), alpha=alpha)


def linearized_ratio(spark, data_dir, control=1, treatment=2):
    return experiments.linearized_ratio(unit_metrics(spark, data_dir, arms=(control, treatment)), control, treatment)


def bucketed_ratio(spark, data_dir, buckets=50):
    return experiments.bucketed_ratio(unit_metrics(spark, data_dir), buckets)


def bootstrap_mean(spark, data_dir, reps=2000, seed=SEED):
    rows = _revenue(spark, data_dir).withColumnRenamed("VARIANT_NAME", "arm")
    return bootstrap.bootstrap_mean(rows, "arm", "REVENUE", reps, seed)


def bootstrap_ratio(spark, data_dir, reps=2000, seed=SEED):
    units = unit_metrics(spark, data_dir, arms=(1, 2))
    return bootstrap.bootstrap_ratio(units, "exp_group", "likes", "views", reps, seed)


def bootstrap_difference(spark, data_dir, reps=2000, seed=SEED):
    return bootstrap.bootstrap_difference(bootstrap_mean(spark, data_dir, reps, seed), "arm", "control", "variant")


def bootstrap_overlap(spark, data_dir, reps=2000, seed=SEED):
    return bootstrap.bootstrap_overlap(bootstrap_mean(spark, data_dir, reps, seed), "arm", "control", "variant")


def log_metric_test(spark, data_dir):
    return experiments.log_metric_test(_game(spark, data_dir), "version", "sum_gamerounds", "gate_30", "gate_40")


def quantile_bins(spark, data_dir, q=10):
    return bootstrap.quantile_bins(_game(spark, data_dir), "version", "sum_gamerounds", q)


def decile_bootstrap(spark, data_dir, q=10, reps=2000, seed=SEED):
    return bootstrap.decile_bootstrap(_game(spark, data_dir), "version", "sum_gamerounds",
                                      "gate_30", "gate_40", q, reps, seed)


def proportion_test(spark, data_dir):
    return experiments.proportion_test(_game(spark, data_dir), "version", ["retention_7", "retention_1"],
                                       "gate_30", "gate_40")


def probability_of_superiority(spark, data_dir):
    payers = _revenue(spark, data_dir).where(F.col("REVENUE") != 0)
    return experiments.probability_of_superiority(payers, "VARIANT_NAME", "REVENUE", "control", "variant")


def normality_test(spark, data_dir):
    return experiments.normality_test(_revenue(spark, data_dir), "REVENUE", "VARIANT_NAME")


def minimum_detectable_effect(spark, data_dir, alpha=0.05, power=0.8):
    return experiments.minimum_detectable_effect(_game(spark, data_dir), "version", "sum_gamerounds",
                                                 "gate_30", "gate_40", alpha, power)


def exact_sample(spark, data_dir, k=500, seed=SEED):
    return sampling.exact_sample(_game(spark, data_dir), k, seed, ["version"], ["userid"])


def ctr_experiment_run(spark, data_dir, start=None, end=None, control=1, treatment=2):
    return jobs.ctr_experiment_run(_feed(spark, data_dir), start, end, control, treatment)


def game_experiment_run(spark, data_dir):
    return jobs.game_experiment_run(_game(spark, data_dir))


def revenue_experiment_run(spark, data_dir):
    return jobs.revenue_experiment_run(_revenue(spark, data_dir))


def experiment_scorecard(spark, data_dir):
    return jobs.experiment_scorecard(_feed(spark, data_dir), _game(spark, data_dir), _revenue(spark, data_dir),
                                     None, None)


def bootstrap_normality(spark, data_dir, reps=2000, seed=SEED):
    return bootstrap.replicate_normality(bootstrap_mean(spark, data_dir, reps, seed), "arm", "control", "variant")


def experiment_bootstrap_run(spark, data_dir, reps=2000, seed=SEED):
    return jobs.experiment_bootstrap_run(_game(spark, data_dir), unit_metrics(spark, data_dir, arms=(1, 2)), reps, seed)


def experiment_split_check(spark, data_dir):
    checks = [("ctr", _feed(spark, data_dir), "user_id", "exp_group", 1, 2),
              ("game", _game(spark, data_dir), "userid", "version", "gate_30", "gate_40"),
              ("revenue", _revenue(spark, data_dir), "USER_ID", "VARIANT_NAME", "control", "variant")]
    parts = [experiments.split_check(*check).select(F.lit(name).alias("experiment"), "*") for name, *check in checks]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def segment_migration_run(spark, data_dir, first=(RFM_START, RFM_END), second=(RFM_END, dt.datetime(2025, 1, 1))):
    features = [rfm.rfm_features(rfm.clean_transactions(_retail(spark, data_dir), *period)) for period in (first, second)]
    return rfm.segment_migration(*features)
