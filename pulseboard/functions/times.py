"""Points in time as UTC, whatever zone the calling process runs in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value) -> dt.datetime:
    """A naive UTC ``datetime`` from a datetime, date or ISO text; a stated offset is converted."""
    if not isinstance(value, dt.date):
        value = dt.datetime.fromisoformat(str(value))
    if not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def utc_literal(value) -> Column:
    """A timestamp literal; without its zone PySpark would read it in the process's own."""
    return F.lit(as_timestamp(value).replace(tzinfo=dt.timezone.utc))
