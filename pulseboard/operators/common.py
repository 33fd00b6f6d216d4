"""Small column helpers shared by the event-log operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.functions.times import as_timestamp, utc_literal


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_range(col: str, first_day, last_day) -> Column:
    """``first_day <= date(col) <= last_day`` written as a timestamp range.

    A plain range on the raw column reaches the Parquet reader as pushed
    filters, so row groups outside the days are skipped.
    """
    lo = dt.datetime.combine(as_date(first_day), dt.time())
    hi = dt.datetime.combine(as_date(last_day) + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= utc_literal(lo)) & (F.col(col) < utc_literal(hi))


def action_kind() -> Column:
    """The feed action with surrounding blanks removed and case folded."""
    return F.lower(F.trim(F.col("action")))


def gender_label(col: str = "gender") -> Column:
    """'male' for 1, 'female' for other known codes, NULL when unknown."""
    g = F.col(col)
    return F.when(g == 1, F.lit("male")).when(g.isNotNull(), F.lit("female"))


def known_age(col: str = "age") -> Column:
    """Age when positive; 0 and NULL mean unknown."""
    return F.when(F.col(col) > 0, F.col(col))


def week_start(col) -> Column:
    """Monday of the week of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "week")
