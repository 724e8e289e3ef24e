"""Monthly rollups of the long source breakdown to one row per area and month.

Sums are conditional: rows outside a category add 0, so an absent
category sums to 0, while a group made only of matching NULL values stays
NULL. Unknown source labels count as domestic generation (or total
emissions) but in no category, which the business-rule check then flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridpanel.config import DEFAULTS, PanelConfig

KEYS = ("country_name", "country_code", "month")


def _in_set(measure: str, cond) -> F.Column:
    return F.sum(F.when(cond, F.col(measure)).otherwise(F.lit(0.0)))


def generation_monthly(stg_generation: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    """Category sums per area name, code and month.

    Domestic generation is the sum of its parts (renewable + fossil +
    nuclear + unknown labels), so an area that generates from one category
    only gets exactly that category's total and a share of exactly 100,
    whatever order the rows are added in. It is NULL by the direct rule:
    when every row of the group is domestic and NULL.
    """
    src = F.col("energy_source")
    x = "generation_twh"
    known = [*cfg.renewable, *cfg.fossil, cfg.nuclear, cfg.net_imports]
    g = stg_generation.groupBy(*KEYS).agg(
        _in_set(x, src.isin(*cfg.renewable)).alias("renewable_generation_twh"),
        _in_set(x, src.isin(*cfg.fossil)).alias("fossil_generation_twh"),
        _in_set(x, src == F.lit(cfg.nuclear)).alias("nuclear_generation_twh"),
        _in_set(x, src == F.lit(cfg.net_imports)).alias("net_imports_twh"),
        _in_set(x, ~src.isin(*known)).alias("_other"),
        _in_set(x, src != F.lit(cfg.net_imports)).alias("_domestic_direct"),
        F.sum(x).alias("electricity_supply_twh"),
    )
    parts = F.col("renewable_generation_twh") + F.col("fossil_generation_twh") + F.col("nuclear_generation_twh") + F.col("_other")
    return g.select(
        *KEYS, "renewable_generation_twh", "fossil_generation_twh", "nuclear_generation_twh", "net_imports_twh",
        F.when(F.col("_domestic_direct").isNotNull(), parts).alias("domestic_generation_twh"),
        "electricity_supply_twh",
    )


def emissions_monthly(stg_emissions: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    src = F.col("energy_source")
    x = "emissions_mtco2"
    return stg_emissions.groupBy(*KEYS).agg(
        _in_set(x, src.isin(*cfg.renewable)).alias("renewable_emissions_mtco2"),
        _in_set(x, src.isin(*cfg.fossil)).alias("fossil_emissions_mtco2"),
        _in_set(x, src == F.lit(cfg.nuclear)).alias("nuclear_emissions_mtco2"),
        F.sum(x).alias("total_emissions_mtco2"),
    )
