"""Jobs that check delivered figures against recomputed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators import consistency
from gridpanel.plans.reference_sql import with_layers
from gridpanel.plans.warehouse import Warehouse


def delivered_share_recheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered shares of generation against shares recomputed per area, month and source."""
    return consistency.share_recheck(Warehouse.open(spark, source_dir).staged("generation"))


def emissions_intensity_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered carbon intensities against emissions over domestic generation."""
    wh = Warehouse.open(spark, source_dir)
    return consistency.intensity_recheck(wh.staged("generation"), wh.staged("emissions"), wh.staged("intensity"))


DELIVERED_SHARE_RECHECK_SQL = with_layers("""
SELECT *, abs(gap_pp) > 0.1 + 1e-6 AS flagged FROM (
  SELECT *, CASE WHEN abs(delivered_share_pct - recomputed_share_pct) < 1e-6 THEN 0.0
                 ELSE delivered_share_pct - recomputed_share_pct END AS gap_pp
  FROM (
    SELECT g.country_code, g.month, g.energy_source, g.share_of_generation_pct AS delivered_share_pct,
           100 * g.generation_twh / nullif(d.domestic, 0) AS recomputed_share_pct
    FROM stg_generation g LEFT JOIN (
      SELECT country_code, month, sum(generation_twh) AS domestic FROM stg_generation
      WHERE energy_source <> 'Net imports' GROUP BY ALL
    ) d ON g.country_code = d.country_code AND g.month = d.month))""")

EMISSIONS_INTENSITY_CONSISTENCY_SQL = with_layers("""
SELECT *, abs(gap) > 1 + 1e-6 AS flagged FROM (
  SELECT *, CASE WHEN abs(delivered_intensity - recomputed_intensity) < 1e-6 THEN 0.0
                 ELSE delivered_intensity - recomputed_intensity END AS gap
  FROM (
    SELECT i.country_code, i.month, e.total AS total_emissions_mtco2, g.total AS domestic_generation_twh,
           i.carbon_intensity_gco2_per_kwh AS delivered_intensity, 1000 * e.total / nullif(g.total, 0) AS recomputed_intensity
    FROM stg_intensity i
    LEFT JOIN (SELECT country_code, month, sum(emissions_mtco2) AS total FROM stg_emissions GROUP BY ALL) e
      ON i.country_code = e.country_code AND i.month = e.month
    LEFT JOIN (SELECT country_code, month, sum(generation_twh) AS total FROM stg_generation
               WHERE energy_source <> 'Net imports' GROUP BY ALL) g
      ON i.country_code = g.country_code AND i.month = g.month))""")
