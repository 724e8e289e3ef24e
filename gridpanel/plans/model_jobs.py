"""Jobs that build the current record sets, rollups and marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridpanel.config import DEFAULTS
from gridpanel.operators.current import late_revisions, scope_extract
from gridpanel.plans.reference_sql import current_cte, with_layers
from gridpanel.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


def _write_current(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    wh = Warehouse.open(spark, source_dir)
    rows = wh.store_current()[dataset]
    log.info("current %s records written: %d rows", dataset, rows)
    return wh.current(dataset)


def current_generation_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cleaned generation record per area, month and source, written as a table."""
    return _write_current(spark, source_dir, "generation")


def current_demand_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cleaned demand record per area and month, written as a table."""
    return _write_current(spark, source_dir, "demand")


def current_emissions_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cleaned emissions record per area, month and source, written as a table."""
    return _write_current(spark, source_dir, "emissions")


def current_intensity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cleaned carbon-intensity record per area and month, written as a table."""
    return _write_current(spark, source_dir, "intensity")


CURRENT_GENERATION_RECORDS_SQL = f"WITH c AS ({current_cte('generation')}) SELECT * FROM c"
CURRENT_DEMAND_RECORDS_SQL = f"WITH c AS ({current_cte('demand')}) SELECT * FROM c"
CURRENT_EMISSIONS_RECORDS_SQL = f"WITH c AS ({current_cte('emissions')}) SELECT * FROM c"
CURRENT_INTENSITY_RECORDS_SQL = f"WITH c AS ({current_cte('intensity')}) SELECT * FROM c"


def generation_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged generation rolled up to area name, code and month."""
    return Warehouse.open(spark, source_dir).generation_rollup()


GENERATION_MONTHLY_ROLLUP_SQL = with_layers("SELECT * FROM int_generation")


def emissions_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged power-sector emissions rolled up to area name, code and month."""
    return Warehouse.open(spark, source_dir).emissions_rollup()


EMISSIONS_MONTHLY_ROLLUP_SQL = with_layers("SELECT * FROM int_emissions")


def country_monthly_energy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the energy fact, both dimensions and the forecast fact, then run the test suite.

    Staging and rollups stay unstored views inside the fact's plan. The
    test suite's report is logged; the gate that blocks export lives in the
    monthly refresh.
    """
    from gridpanel.operators.quality import mart_test_suite as run_suite

    wh = Warehouse.open(spark, source_dir)
    fact = wh.stored_fact()
    for name in ("dim_country", "dim_month", "fct_carbon_intensity_forecast"):
        wh.stored(name)
    failed = run_suite(wh).where("NOT passed").count()
    log.info("mart tests after build: %d failing checks", failed)
    return fact


COUNTRY_MONTHLY_ENERGY_FACT_SQL = with_layers("SELECT * FROM fact")


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension from the staged demand records, stored as a table."""
    return Warehouse.open(spark, source_dir).stored("dim_country")


DIM_COUNTRY_SQL = with_layers(
    "SELECT DISTINCT country_code, country_name FROM stg_demand "
    "WHERE country_code IS NOT NULL AND country_name IS NOT NULL"
)


def dim_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month dimension of the months observed in the energy fact, stored as a table."""
    return Warehouse.open(spark, source_dir).stored("dim_month")


DIM_MONTH_SQL = with_layers(
    """SELECT CAST(year(month) * 100 + month(month) AS INTEGER) AS month_key, month AS month_start,
         CAST(year(month) AS INTEGER) AS calendar_year, CAST(month(month) AS INTEGER) AS calendar_month_number,
         'Q' || CAST(quarter(month) AS VARCHAR) AS calendar_quarter, strftime(month, '%B') AS month_name,
         strftime(month, '%Y-%m') AS year_month
       FROM (SELECT DISTINCT month FROM fact WHERE month IS NOT NULL)"""
)


def persistence_forecast_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous-month persistence forecast of carbon intensity, stored as a table."""
    return Warehouse.open(spark, source_dir).stored("fct_carbon_intensity_forecast")


PERSISTENCE_FORECAST_FACT_SQL = with_layers("SELECT * FROM forecast")


def scoped_generation_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw generation rows inside the extract request (expected areas, start month, leaf series)."""
    wh = Warehouse.open(spark, source_dir)
    return scope_extract(wh.raw("generation"), wh.expected_codes(), DEFAULTS.start_month)


SCOPED_GENERATION_EXTRACT_SQL = """
SELECT r.* FROM raw_electricity_generation r
WHERE CAST(r.date AS DATE) >= DATE '2015-01-01' AND r.is_aggregate_series = false
  AND upper(trim(r.entity_code, ' ' || chr(160))) IN (SELECT area_code FROM area_registry WHERE active)"""


def late_revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation records carried by several extracts, with how their value moved."""
    return late_revisions(Warehouse.open(spark, source_dir).raw("generation"))


LATE_REVISION_SUMMARY_SQL = """
WITH c AS (
  SELECT upper(trim(entity_code, ' ' || chr(160))) AS country_code, CAST(date AS DATE) AS month,
         trim(series, ' ' || chr(160)) AS energy_source, generation_twh, extracted_at
  FROM raw_electricity_generation),
k AS (
  SELECT *,
    first_value(generation_twh) OVER (PARTITION BY country_code, month, energy_source
      ORDER BY extracted_at ASC, generation_twh ASC NULLS FIRST) AS first_value,
    first_value(generation_twh) OVER (PARTITION BY country_code, month, energy_source
      ORDER BY extracted_at DESC, generation_twh DESC NULLS LAST) AS latest_value
  FROM c WHERE month IS NOT NULL AND country_code IS NOT NULL AND energy_source IS NOT NULL)
SELECT country_code, month, energy_source,
  count(DISTINCT extracted_at) AS extracts, min(extracted_at) AS first_extracted_at,
  max(extracted_at) AS latest_extracted_at, any_value(first_value) AS first_value,
  any_value(latest_value) AS latest_value,
  count(DISTINCT generation_twh) AS distinct_values, count(DISTINCT generation_twh) > 1 AS revised
FROM k GROUP BY country_code, month, energy_source HAVING count(DISTINCT extracted_at) >= 2"""
