"""Division and rounding with the conventions the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(x, digits: int = 2) -> Column:
    """Round a double half-to-even the way NumPy and pandas do: ``rint(x * 10^d) / 10^d``.

    ``F.round`` rounds half up and ``F.bround`` works on the exact decimal value,
    so neither reproduces the float rounding of the reports (0.125 -> 0.12).
    """
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def pct(num, den, digits: int | None = 2) -> Column:
    """``100 * num / den``, NULL on a zero denominator, optionally rounded half-to-even."""
    value = F.lit(100.0) * safe_div(num, den)
    return value if digits is None else round_half_even(value, digits)
