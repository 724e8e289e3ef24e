"""Marts: the monthly energy fact, the area and month dimensions and the
persistence forecast fact.

The fact's spine is the staged demand: every demand row is left-joined on
``(country_code, month)`` to the generation and emissions rollups and the
staged intensity. Rollups group by name as well, so an area delivered under
two spellings in one month yields one fact row per combination; the grain
check reports that. All joins are equi-joins on the same two keys, so
Spark co-partitions the four inputs once and adaptive execution may turn a
small side into a broadcast from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridpanel.config import (
    DEFAULTS,
    PERSISTENCE_METHOD,
    SPLIT_FINAL,
    SPLIT_TRAINING,
    SPLIT_VALIDATION,
    PanelConfig,
)
from gridpanel.functions import month_key, pct_of

JOIN_KEYS = ["country_code", "month"]

FACT_COLUMNS = (
    "country_name", "country_code", "month", "demand_twh",
    "renewable_generation_twh", "fossil_generation_twh", "nuclear_generation_twh", "net_imports_twh",
    "domestic_generation_twh", "electricity_supply_twh",
    "renewable_emissions_mtco2", "fossil_emissions_mtco2", "nuclear_emissions_mtco2", "total_emissions_mtco2",
    "carbon_intensity_gco2_per_kwh", "renewable_share_pct", "fossil_share_pct", "nuclear_share_pct",
    "net_import_dependence_pct", "supply_demand_gap_twh",
)

FORECAST_COLUMNS = (
    "country_code", "month", "actual_carbon_intensity_gco2_per_kwh", "predicted_carbon_intensity_gco2_per_kwh",
    "forecast_error_gco2_per_kwh", "absolute_error_gco2_per_kwh", "squared_error", "evaluation_split",
    "forecast_method",
)


def energy_kpis(joined: DataFrame) -> DataFrame:
    """Shares of domestic generation, import dependence and the supply gap."""
    dom = F.col("domestic_generation_twh")
    return (
        joined.withColumn("renewable_share_pct", pct_of("renewable_generation_twh", dom))
        .withColumn("fossil_share_pct", pct_of("fossil_generation_twh", dom))
        .withColumn("nuclear_share_pct", pct_of("nuclear_generation_twh", dom))
        .withColumn("net_import_dependence_pct", pct_of("net_imports_twh", "demand_twh"))
        .withColumn("supply_demand_gap_twh", F.col("electricity_supply_twh") - F.col("demand_twh"))
    )


def country_monthly_energy(
    stg_demand: DataFrame,
    generation_rollup: DataFrame,
    emissions_rollup: DataFrame,
    stg_intensity: DataFrame,
) -> DataFrame:
    spine = stg_demand.select("country_name", "country_code", "month", "demand_twh")
    joined = (
        spine.join(generation_rollup.drop("country_name"), JOIN_KEYS, "left")
        .join(emissions_rollup.drop("country_name"), JOIN_KEYS, "left")
        .join(stg_intensity.select(*JOIN_KEYS, "carbon_intensity_gco2_per_kwh"), JOIN_KEYS, "left")
    )
    return energy_kpis(joined).select(*FACT_COLUMNS)


def dim_country(stg_demand: DataFrame) -> DataFrame:
    return (
        stg_demand.where(F.col("country_code").isNotNull() & F.col("country_name").isNotNull())
        .select("country_code", "country_name")
        .distinct()
    )


def dim_month(fact: DataFrame) -> DataFrame:
    m = F.col("month")
    months = fact.select("month").where(m.isNotNull()).distinct()
    return months.select(
        month_key(m).alias("month_key"),
        m.alias("month_start"),
        F.year(m).cast("int").alias("calendar_year"),
        F.month(m).cast("int").alias("calendar_month_number"),
        F.concat(F.lit("Q"), F.quarter(m).cast("string")).alias("calendar_quarter"),
        F.date_format(m, "MMMM").alias("month_name"),
        F.date_format(m, "yyyy-MM").alias("year_month"),
    )


def evaluation_split(month: F.Column, cfg: PanelConfig = DEFAULTS) -> F.Column:
    return (
        F.when(month < F.lit(cfg.validation_from), F.lit(SPLIT_TRAINING))
        .when(month < F.lit(cfg.final_test_from), F.lit(SPLIT_VALIDATION))
        .otherwise(F.lit(SPLIT_FINAL))
    )


def forecast_errors(df: DataFrame, actual: str, predicted: str, prefix: str = "") -> DataFrame:
    err = F.col(actual) - F.col(predicted)
    return (
        df.withColumn(f"{prefix}forecast_error_gco2_per_kwh", err)
        .withColumn(f"{prefix}absolute_error_gco2_per_kwh", F.abs(err))
        .withColumn(f"{prefix}squared_error", F.pow(err, 2))
    )


def persistence_forecast(fact: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    """Predict each month's intensity by the area's previous non-null value.

    Rows without intensity are removed first, so the lag crosses calendar
    gaps. The window is partitioned by area: each partition is one short
    monthly series, so it never grows with the number of areas.
    """
    w = Window.partitionBy("country_code").orderBy("month")
    intensity = F.col("carbon_intensity_gco2_per_kwh")
    rows = fact.where(intensity.isNotNull()).select(
        "country_code",
        "month",
        intensity.alias("actual_carbon_intensity_gco2_per_kwh"),
        F.lag(intensity, 1).over(w).alias("predicted_carbon_intensity_gco2_per_kwh"),
    )
    rows = rows.where(F.col("predicted_carbon_intensity_gco2_per_kwh").isNotNull())
    rows = forecast_errors(rows, "actual_carbon_intensity_gco2_per_kwh", "predicted_carbon_intensity_gco2_per_kwh")
    return rows.select(
        *FORECAST_COLUMNS[:-2],
        evaluation_split(F.col("month"), cfg).alias("evaluation_split"),
        F.lit(PERSISTENCE_METHOD).alias("forecast_method"),
    )
