"""gridpanel: monthly electricity panels on Spark.

Turns landed JSON payloads and raw extract tables into cleaned current
records, dimension and fact marts, quality reports, panel statistics,
regressions and one-month-ahead forecasts, all as DataFrame operators.
"""

from gridpanel.config import PanelConfig, DEFAULTS

__all__ = ["PanelConfig", "DEFAULTS"]
