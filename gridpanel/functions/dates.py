"""Date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# Exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(col: Column | str, what: str = "date") -> Column:
    """Parse a ``YYYY-MM-DD`` string; NULL stays NULL, anything else fails the job.

    The check does not depend on the session's ANSI setting: an unreadable
    value raises through ``raise_error`` when the row is evaluated.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)))
        .otherwise(parsed)
    )


def month_key(col: Column | str) -> Column:
    """``YYYYMM`` as an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def time_index(col: Column | str, base_year: int) -> Column:
    """Months since January of ``base_year``: (year - base) * 12 + month - 1."""
    c = F.col(col) if isinstance(col, str) else col
    return ((F.year(c) - base_year) * 12 + F.month(c) - 1).cast("double")
