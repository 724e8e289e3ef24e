"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gridpanel.functions.text import strip_spaces, area_code
from gridpanel.functions.dates import iso_date, month_key, time_index
from gridpanel.functions.ratios import pct_of, safe_ratio

__all__ = ["strip_spaces", "area_code", "iso_date", "month_key", "time_index", "pct_of", "safe_ratio"]
