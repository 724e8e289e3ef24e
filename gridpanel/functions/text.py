"""Text cleaning of names, codes and labels as delivered upstream."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Padding characters removed from both ends: ordinary and no-break space.
# Tabs and other white space are kept on purpose.
PAD_CHARS = "\u0020\u00a0"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 and U+00A0 characters."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(PAD_CHARS))


def area_code(col: Column | str) -> Column:
    """Canonical area code: padding removed, upper case."""
    return F.upper(strip_spaces(col))
