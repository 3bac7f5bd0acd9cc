"""Ratios used by the fatality, infection and coverage analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(num: Column | str, den: Column | str) -> Column:
    """``(num / den) * 100`` in double, dividing first.

    NULL when either side is NULL or the divisor is 0, so one day without
    cases never fails a job. The order (divide, then multiply) is fixed
    because ``(a / b) * 100`` and ``a * 100 / b`` can differ in the last bit.
    """
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double")) * F.lit(100.0)


def per_million(num: Column | str, den: Column | str) -> Column:
    """``num / den * 1,000,000`` in double; NULL for a NULL or zero divisor."""
    return F.try_divide(_as_col(num).cast("double"), _as_col(den).cast("double")) * F.lit(1_000_000.0)
