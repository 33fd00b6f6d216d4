"""Reference SQL (DuckDB) of the standard runs, with the same parameters filled in.

The SQL constants live beside each operator; this module fills in the
parameters that ``plans.standard`` uses, so both can be run over the same
tables (registered as views under their names) and compared.
"""

from __future__ import annotations

import datetime as dt

from pulseboard.operators import activity, anomalies, bootstrap, cohorts, engagement, experiments, kpis, profiles
from pulseboard.operators import quality, rfm, sessions
from pulseboard.plans import standard as s


def _window(as_of: dt.date, days: int):
    hi = as_of - dt.timedelta(days=1)
    return (hi - dt.timedelta(days=days - 1)).isoformat(), hi.isoformat()


def standard_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating the same result as the standard run."""
    day = s.DAY.isoformat()
    lo30, hi30 = _window(s.AS_OF, 30)
    lo14, hi14 = _window(s.AS_OF, 14)
    a_start, a_end = anomalies.monitoring_range(s.ALERT_AS_OF)
    ts = "%Y-%m-%d %H:%M:%S"
    rfm_args = {"start": s.RFM_START.strftime(ts), "end": s.RFM_END.strftime(ts)}
    out = {
        "feed_user_activity": activity.FEED_USER_ACTIVITY_SQL.format(day=day),
        "message_user_activity": activity.MESSAGE_USER_ACTIVITY_SQL.format(day=day),
        "user_activity_profile": activity.USER_ACTIVITY_PROFILE_SQL.format(day=day),
        "dimension_mart": activity.DIMENSION_MART_SQL.format(day=day),
        "daily_activity_mart_load": activity.DIMENSION_MART_SQL.format(day=day),
        "first_seen": cohorts.FIRST_SEEN_SQL,
        "cohort_retention": cohorts.COHORT_RETENTION_SQL.format(
            start=s.COHORT_START.isoformat(), end=s.COHORT_END.isoformat(), horizon=14),
        "weekly_cohort_audience": cohorts.WEEKLY_COHORT_AUDIENCE_SQL,
        "weekly_audience_flow": cohorts.WEEKLY_AUDIENCE_FLOW_SQL,
        "feed_daily_kpis": kpis.FEED_DAILY_KPIS_SQL.format(lo=lo30, hi=hi30, home="Russia"),
        "message_daily_kpis": kpis.MESSAGE_DAILY_KPIS_SQL.format(lo=lo30, hi=hi30),
        "stickiness": kpis.STICKINESS_SQL.format(lo=lo30, hi=hi30),
        "service_user_days": kpis.SERVICE_USER_DAYS_SQL.format(lo=lo14, hi=hi14),
        "service_overlap": kpis.SERVICE_OVERLAP_SQL.format(lo=lo14, hi=hi14),
        "bucket_metrics": anomalies.BUCKET_METRICS_SQL.format(start=a_start.strftime(ts), end=a_end.strftime(ts)),
        "iqr_bands": anomalies.IQR_BANDS_SQL.format(start=a_start.strftime(ts), end=a_end.strftime(ts)),
        "metric_alerts": anomalies.METRIC_ALERTS_SQL.format(start=a_start.strftime(ts), end=a_end.strftime(ts)),
        "clean_transactions": rfm.CLEAN_TRANSACTIONS_SQL.format(**rfm_args),
        "rfm_features": rfm.RFM_FEATURES_SQL.format(**rfm_args),
        "rfm_scores": rfm.RFM_SCORES_SQL.format(**rfm_args),
        "rfm_lifecycle": rfm.RFM_LIFECYCLE_SQL.format(**rfm_args),
        "rfm_segment_sizes": rfm.RFM_SEGMENT_SIZES_SQL.format(**rfm_args),
        "rfm_band_profile": rfm.RFM_BAND_PROFILE_SQL.format(**rfm_args),
        "rfm_segmentation_run": rfm.RFM_SEGMENTATION_RUN_SQL.format(**rfm_args),
        "invoice_line_profile": quality.INVOICE_LINE_PROFILE_SQL,
        "describe_exact": profiles.DESCRIBE_EXACT_SQL,
        "histogram": profiles.HISTOGRAM_SQL.format(bins=20),
        "top_values": profiles.TOP_VALUES_SQL.format(k=5),
        "tail_split": profiles.TAIL_SPLIT_SQL.format(cutoff=99),
        "impute_capped": profiles.IMPUTE_CAPPED_SQL.format(cap=100),
        "outcome_summary": profiles.OUTCOME_SUMMARY_SQL,
        "unit_metrics": experiments.UNIT_METRICS_SQL.format(lo="1900-01-01", hi="2999-12-31", arms="0, 1, 2, 3"),
        "smoothed_ratio": experiments.SMOOTHED_RATIO_SQL.format(lo="1900-01-01", hi="2999-12-31",
                                                                arms="0, 1, 2, 3"),
        "conversion_summary": experiments.CONVERSION_SUMMARY_SQL,
        "arm_summary": experiments.ARM_SUMMARY_SQL,
        "quantile_bins": bootstrap.QUANTILE_BINS_SQL,
        "app_session_report": sessions.SESSION_REPORT_SQL,
        "hourly_activity_profile": engagement.HOURLY_ACTIVITY_PROFILE_SQL,
        "post_popularity": engagement.POST_POPULARITY_SQL,
        "user_segments_by_activity": engagement.USER_SEGMENTS_BY_ACTIVITY_SQL,
        "message_reciprocity": engagement.MESSAGE_RECIPROCITY_SQL,
        "source_survival_curve": engagement.SOURCE_SURVIVAL_CURVE_SQL.format(
            start=s.SURVIVAL_START.isoformat(), end=s.SURVIVAL_END.isoformat()),
        "activity_drop_breakdown": engagement.ACTIVITY_DROP_BREAKDOWN_SQL.format(
            day=day, before=(s.DAY - dt.timedelta(days=7)).isoformat()),
    }
    return out
