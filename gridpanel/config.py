"""Domain defaults: energy-source categories, periods and forecast splits.

Every operator takes a :class:`PanelConfig`; the defaults describe the
monthly electricity statistics this library was built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Energy-source labels of the upstream statistics service, by category.
RENEWABLE_SOURCES = ("Bioenergy", "Hydro", "Other renewables", "Solar", "Wind")
FOSSIL_SOURCES = ("Coal", "Gas", "Other fossil")
NUCLEAR_SOURCE = "Nuclear"
NET_IMPORTS_SOURCE = "Net imports"

# Dataset names as the service publishes them, and the short names used in reports.
DATASETS = {
    "generation": "electricity-generation/monthly",
    "demand": "electricity-demand/monthly",
    "emissions": "power-sector-emissions/monthly",
    "intensity": "carbon-intensity/monthly",
}

RAW_TABLES = {
    "generation": "raw_electricity_generation",
    "demand": "raw_electricity_demand",
    "emissions": "raw_power_sector_emissions",
    "intensity": "raw_carbon_intensity",
}

# Labels of the persistence forecast fact.
SPLIT_TRAINING = "Training history"
SPLIT_VALIDATION = "Validation"
SPLIT_FINAL = "Final test"
PERSISTENCE_METHOD = "Previous-month persistence"


@dataclass(frozen=True)
class PanelConfig:
    renewable: tuple[str, ...] = RENEWABLE_SOURCES
    fossil: tuple[str, ...] = FOSSIL_SOURCES
    nuclear: str = NUCLEAR_SOURCE
    net_imports: str = NET_IMPORTS_SOURCE
    # Extract scope.
    start_month: dt.date = dt.date(2015, 1, 1)
    # Comparable period for the descriptive statistics.
    comparable_from: dt.date = dt.date(2016, 1, 1)
    # Complete calendar years for seasonal profiles and the regressions.
    complete_from: dt.date = dt.date(2016, 1, 1)
    complete_to: dt.date = dt.date(2025, 12, 1)
    # Last month with emissions for the emissions regression.
    emissions_to: dt.date = dt.date(2026, 6, 1)
    trend_base_year: int = 2016
    # Temporal holdout of the intensity regression.
    ols_holdout_from: dt.date = dt.date(2024, 1, 1)
    # Forecast splits: validation and final test start here.
    validation_from: dt.date = dt.date(2023, 1, 1)
    final_test_from: dt.date = dt.date(2025, 1, 1)
    # Expanding-window cross-validation years.
    fold_years: tuple[int, ...] = (2019, 2020, 2021, 2022)
    rolling_window: int = 12
    hac_lags: int = 12
    seed: int = 42


DEFAULTS = PanelConfig()
