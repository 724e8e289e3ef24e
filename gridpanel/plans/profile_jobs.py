"""Jobs that profile the raw extract tables before modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridpanel.operators import profiling
from gridpanel.plans.warehouse import DATASET_ORDER, Warehouse

_RAW = {
    "generation": "raw_electricity_generation",
    "demand": "raw_electricity_demand",
    "emissions": "raw_power_sector_emissions",
    "intensity": "raw_carbon_intensity",
}


def raw_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct stored codes and date range of each raw table, as a load check."""
    wh = Warehouse.open(spark, source_dir)
    return profiling.load_summary({d: wh.raw(d) for d in DATASET_ORDER})


RAW_LOAD_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS dataset_order, '{d}' AS dataset, count(*) AS rows, "
    f"count(DISTINCT entity_code) AS countries, min(date) AS first_month, max(date) AS last_month FROM {_RAW[d]}"
    for i, d in enumerate(sorted(_RAW), start=1)
)


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-format quality profile of the four raw tables (reports, never fails)."""
    wh = Warehouse.open(spark, source_dir)
    codes = wh.expected_codes()
    return reduce(DataFrame.unionByName, [profiling.table_profile(wh.raw(d), d, codes) for d in DATASET_ORDER])


def _profile_sql(dataset: str) -> str:
    t = _RAW[dataset]
    keys = ["entity_code", "date"] + (["series"] if dataset in ("generation", "emissions") else [])
    measures = {
        "generation": ["generation_twh", "share_of_generation_pct"],
        "demand": ["demand_twh"],
        "emissions": ["emissions_mtco2", "share_of_emissions_pct"],
        "intensity": ["emissions_intensity_gco2_per_kwh"],
    }[dataset]
    parts = [f"SELECT '{t}' AS table_name, 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) AS DOUBLE) AS value FROM {t}"]
    parts.append(
        f"SELECT '{t}', 'duplicate_key_groups', NULL, CAST(count(*) AS DOUBLE) FROM "
        f"(SELECT 1 FROM {t} GROUP BY {', '.join(keys)} HAVING count(*) > 1)"
    )
    for c in ["entity"] + keys:
        parts.append(f"SELECT '{t}', 'nulls', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) FROM {t}")
    for m in measures:
        parts.append(f"SELECT '{t}', 'null_values', '{m}', CAST(count(*) FILTER (WHERE {m} IS NULL) AS DOUBLE) FROM {t}")
        parts.append(f"SELECT '{t}', 'min', '{m}', min({m}) FROM {t}")
        parts.append(f"SELECT '{t}', 'max', '{m}', max({m}) FROM {t}")
    obs = f"(SELECT DISTINCT entity_code FROM {t} WHERE entity_code IS NOT NULL)"
    exp = "(SELECT DISTINCT area_code FROM area_registry WHERE active)"
    parts.append(f"SELECT '{t}', 'observed_codes', 'entity_code', CAST(count(*) AS DOUBLE) FROM {obs}")
    parts.append(f"SELECT '{t}', 'missing_codes', 'entity_code', CAST(count(*) AS DOUBLE) FROM {exp} e "
                 f"WHERE area_code NOT IN (SELECT entity_code FROM {obs})")
    parts.append(f"SELECT '{t}', 'unexpected_codes', 'entity_code', CAST(count(*) AS DOUBLE) FROM {obs} o "
                 f"WHERE entity_code NOT IN (SELECT area_code FROM {exp})")
    return "\nUNION ALL\n".join(parts)


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(d) for d in DATASET_ORDER)


def area_code_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned area codes of each dataset against the active registry."""
    wh = Warehouse.open(spark, source_dir)
    codes = wh.expected_codes()
    return reduce(DataFrame.unionByName, [profiling.code_reconciliation(wh.raw(d), d, codes) for d in DATASET_ORDER])


AREA_CODE_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, coalesce(s.c, e.area_code) AS area_code,
          CASE WHEN s.c IS NOT NULL AND e.area_code IS NOT NULL THEN 'observed'
               WHEN e.area_code IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS status
        FROM (SELECT DISTINCT upper(trim(entity_code, ' ' || chr(160))) AS c FROM {_RAW[d]} WHERE entity_code IS NOT NULL) s
        FULL OUTER JOIN (SELECT DISTINCT area_code FROM area_registry WHERE active) e ON s.c = e.area_code"""
    for d in DATASET_ORDER
)


def monthly_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and area: month span, distinct months and months missing inside it."""
    wh = Warehouse.open(spark, source_dir)
    return reduce(DataFrame.unionByName, [profiling.coverage_gaps(wh.raw(d), d) for d in DATASET_ORDER])


MONTHLY_COVERAGE_GAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, country_code, min(month) AS first_month, max(month) AS last_month,
          count(DISTINCT month) AS distinct_months,
          (year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month))) + 1
            - count(DISTINCT month) AS missing_months
        FROM (SELECT upper(trim(entity_code, ' ' || chr(160))) AS country_code, CAST(date AS DATE) AS month
              FROM {_RAW[d]} WHERE entity_code IS NOT NULL AND date IS NOT NULL)
        GROUP BY country_code"""
    for d in DATASET_ORDER
)


def approx_raw_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based profile of each raw table: approximate distinct codes and measure quantiles."""
    wh = Warehouse.open(spark, source_dir)
    return reduce(DataFrame.unionByName, [profiling.approx_profile(wh.raw(d), d) for d in DATASET_ORDER])


def approx_intensity_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of carbon intensity across areas, per month."""
    return profiling.intensity_quantiles_by_month(Warehouse.open(spark, source_dir).stored_fact())
