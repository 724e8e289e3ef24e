"""Ratios that give NULL, never an error, for a zero or missing divisor."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 (or -0.0) or either side is NULL."""
    return F.try_divide(_c(num), _c(den))


def pct_of(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole with the NULL rules of :func:`safe_ratio`.

    The ratio is taken first, so a part equal to the whole gives exactly 100.
    """
    return F.try_divide(_c(part), _c(whole)) * F.lit(100.0)
