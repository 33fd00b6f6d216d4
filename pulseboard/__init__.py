"""pulseboard: product analytics as composable Spark DataFrame operators.

Event logs, invoices and experiment tables go in; daily activity marts, cohort
retention, KPI reports, anomaly alerts, RFM segments, distribution profiles and
A/B test results come out.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the whole job and
the heavy work (scans, shuffles, aggregates, windows) runs on the executors.

Packages
--------
``functions``  column helpers: rounding, safe division, hashing, p-values, exact quantiles
``sources``    table schemas, typed readers and idempotent table writers
``operators``  the analytical operators (activity, cohorts, kpis, anomalies, rfm,
               experiments, profiles, quality)
``plans``      scheduled jobs that chain operators and store their results
``streaming``  Structured Streaming versions of the 15-minute monitor
"""

from pulseboard.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
