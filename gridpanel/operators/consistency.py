"""Delivered figures held against the same figures computed from other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Smaller gaps are rounding in the sums, not in the data.
NOISE = 1e-6


def _gap(delivered: str, recomputed: str) -> Column:
    gap = F.col(delivered) - F.col(recomputed)
    return F.when(F.abs(gap) < NOISE, F.lit(0.0)).otherwise(gap)


def _domestic(generation: str = "generation_twh") -> Column:
    return F.when(F.col("energy_source") != "Net imports", F.col(generation))


def share_recheck(generation: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Each delivered share of generation beside the share of the area's domestic generation.

    ``generation`` holds staged records. An area-month is one window, which stays small:
    it has a row per source. Gaps above ``tolerance`` percentage points are flagged.
    """
    total = F.sum(_domestic()).over(Window.partitionBy("country_code", "month"))
    rows = generation.select(
        "country_code", "month", "energy_source", F.col("share_of_generation_pct").alias("delivered_share_pct"),
        F.try_divide(100 * F.col("generation_twh"), total).alias("recomputed_share_pct"),
    )
    return rows.withColumn("gap_pp", _gap("delivered_share_pct", "recomputed_share_pct")).withColumn(
        "flagged", F.abs("gap_pp") > tolerance + NOISE)


def intensity_recheck(generation: DataFrame, emissions: DataFrame, intensity: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Each delivered carbon intensity beside total emissions over domestic generation.

    All three hold staged records. Gaps above ``tolerance`` gCO2/kWh are flagged.
    """
    key = ["country_code", "month"]
    domestic = generation.groupBy(*key).agg(F.sum(_domestic()).alias("domestic_generation_twh"))
    emitted = emissions.groupBy(*key).agg(F.sum("emissions_mtco2").alias("total_emissions_mtco2"))
    rows = intensity.join(emitted, key, "left").join(domestic, key, "left").select(
        *key, "total_emissions_mtco2", "domestic_generation_twh", F.col("carbon_intensity_gco2_per_kwh").alias("delivered_intensity"),
        F.try_divide(1000 * F.col("total_emissions_mtco2"), F.col("domestic_generation_twh")).alias("recomputed_intensity"),
    )
    return rows.withColumn("gap", _gap("delivered_intensity", "recomputed_intensity")).withColumn("flagged", F.abs("gap") > tolerance + NOISE)
