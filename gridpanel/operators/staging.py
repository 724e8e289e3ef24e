"""Staged models: current records with aggregate areas and series dropped.

A NULL aggregate flag drops the row (three-valued logic: only rows whose
flags are known to be false are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F



STAGED_COLUMNS = {
    "generation": ("country_name", "country_code", "month", "energy_source", "generation_twh", "share_of_generation_pct"),
    "demand": ("country_name", "country_code", "month", "demand_twh"),
    "emissions": ("country_name", "country_code", "month", "energy_source", "emissions_mtco2", "share_of_emissions_pct"),
    "intensity": ("country_name", "country_code", "month", "carbon_intensity_gco2_per_kwh"),
}


def staged(current: DataFrame, dataset: str) -> DataFrame:
    cond = F.col("is_aggregate_entity") == F.lit(False)
    if dataset in ("generation", "emissions"):
        cond = cond & (F.col("is_aggregate_series") == F.lit(False))
    return current.where(cond).select(*STAGED_COLUMNS[dataset])
