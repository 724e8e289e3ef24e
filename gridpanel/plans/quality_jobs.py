"""Jobs that test the models: rule, grain and relationship violations and the suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.operators import quality
from gridpanel.plans.reference_sql import with_layers
from gridpanel.plans.warehouse import Warehouse


def mart_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared data test over all ten models, one row per check and column."""
    return quality.mart_test_suite(Warehouse.open(spark, source_dir))


def _suite_sql() -> str:
    models = {
        # model name: (reference view, columns)
        "stg_electricity_generation": ("stg_generation", ["country_name", "country_code", "month", "energy_source",
                                                          "generation_twh", "share_of_generation_pct"]),
        "stg_electricity_demand": ("stg_demand", ["country_name", "country_code", "month", "demand_twh"]),
        "stg_power_sector_emissions": ("stg_emissions", ["country_name", "country_code", "month", "energy_source",
                                                         "emissions_mtco2", "share_of_emissions_pct"]),
        "stg_carbon_intensity": ("stg_intensity", ["country_name", "country_code", "month",
                                                   "carbon_intensity_gco2_per_kwh"]),
        "int_generation_monthly": ("int_generation", ["country_name", "country_code", "month",
                                                      "renewable_generation_twh", "fossil_generation_twh",
                                                      "nuclear_generation_twh", "net_imports_twh",
                                                      "domestic_generation_twh", "electricity_supply_twh"]),
        "int_emissions_monthly": ("int_emissions", ["country_name", "country_code", "month",
                                                    "renewable_emissions_mtco2", "fossil_emissions_mtco2",
                                                    "nuclear_emissions_mtco2", "total_emissions_mtco2"]),
        "fct_country_monthly_energy": ("fact", None),
        "dim_country": ("dim_country_", ["country_code", "country_name"]),
        "dim_month": ("dim_month_", ["month_key", "month_start", "calendar_year", "calendar_month_number",
                                     "calendar_quarter", "month_name", "year_month"]),
        "fct_carbon_intensity_forecast": ("forecast", ["country_code", "month", "actual_carbon_intensity_gco2_per_kwh",
                                                       "predicted_carbon_intensity_gco2_per_kwh",
                                                       "forecast_error_gco2_per_kwh", "absolute_error_gco2_per_kwh",
                                                       "squared_error", "evaluation_split", "forecast_method"]),
    }
    from gridpanel.operators.marts import FACT_COLUMNS

    models["fct_country_monthly_energy"] = ("fact", list(FACT_COLUMNS))
    emissions = set(quality.EMISSIONS_SUMS)
    parts = []

    def row(model, check, column, count_sql):
        col = "CAST(NULL AS VARCHAR)" if column is None else f"'{column}'"
        parts.append(f"SELECT '{model}' AS model, '{check}' AS \"check\", {col} AS column_name, "
                     f"CAST(({count_sql}) AS BIGINT) AS failures")

    for model, (view, cols) in models.items():
        for c in cols:
            if (model.startswith("stg_") and c == "country_name") or (model == "fct_country_monthly_energy" and c in emissions):
                continue
            row(model, "not_null", c, f"SELECT count(*) FROM {view} WHERE {c} IS NULL")
        if "country_code" in cols:
            row(model, "accepted_values", "country_code",
                f"SELECT count(*) FROM {view} WHERE country_code IS NOT NULL AND country_code NOT IN "
                f"(SELECT area_code FROM area_registry WHERE active)")
    row("dim_month", "accepted_values", "calendar_month_number",
        "SELECT count(*) FROM dim_month_ WHERE calendar_month_number NOT BETWEEN 1 AND 12")
    row("dim_month", "accepted_values", "calendar_quarter",
        "SELECT count(*) FROM dim_month_ WHERE calendar_quarter NOT IN ('Q1', 'Q2', 'Q3', 'Q4')")
    row("fct_carbon_intensity_forecast", "accepted_values", "evaluation_split",
        "SELECT count(*) FROM forecast WHERE evaluation_split NOT IN ('Training history', 'Validation', 'Final test')")
    row("fct_carbon_intensity_forecast", "accepted_values", "forecast_method",
        "SELECT count(*) FROM forecast WHERE forecast_method <> 'Previous-month persistence'")
    for model, cols in (("dim_country", ["country_code", "country_name"]),
                        ("dim_month", ["month_key", "month_start", "year_month"])):
        for c in cols:
            row(model, "unique", c, f"SELECT count(*) FROM (SELECT {c} FROM {models[model][0]} WHERE {c} IS NOT NULL "
                                    f"GROUP BY {c} HAVING count(*) > 1)")
    row("fct_carbon_intensity_forecast", "relationships", "country_code",
        "SELECT count(*) FROM forecast WHERE country_code IS NOT NULL AND country_code NOT IN "
        "(SELECT country_code FROM dim_country_)")
    row("fct_carbon_intensity_forecast", "relationships", "month",
        "SELECT count(*) FROM forecast WHERE month IS NOT NULL AND month NOT IN (SELECT month_start FROM dim_month_)")
    for model, keys in quality.GRAINS.items():
        view = models[model][0]
        row(model, "grain", None, f"SELECT count(*) FROM (SELECT 1 FROM {view} GROUP BY {', '.join(keys)} "
                                  f"HAVING count(*) > 1)")
    fact_rules = ENERGY_FACT_RULE_VIOLATIONS_SQL.split("\nSELECT country_code, month, demand_twh", 1)[1]
    row("fct_country_monthly_energy", "rules", None,
        "SELECT count(*) FROM (SELECT country_code, month, demand_twh" + fact_rules + ")")
    forecast_rules = FORECAST_RULE_VIOLATIONS_SQL.split("\nSELECT * FROM (", 1)[1]
    row("fct_carbon_intensity_forecast", "rules", None, "SELECT count(*) FROM (" + forecast_rules)
    body = "\nUNION ALL\n".join(parts)
    return with_layers(
        """, dim_country_ AS (SELECT DISTINCT country_code, country_name FROM stg_demand
                             WHERE country_code IS NOT NULL AND country_name IS NOT NULL),
           dim_month_ AS (SELECT CAST(year(month) * 100 + month(month) AS INTEGER) AS month_key, month AS month_start,
             CAST(year(month) AS INTEGER) AS calendar_year, CAST(month(month) AS INTEGER) AS calendar_month_number,
             'Q' || CAST(quarter(month) AS VARCHAR) AS calendar_quarter, strftime(month, '%B') AS month_name,
             strftime(month, '%Y-%m') AS year_month
           FROM (SELECT DISTINCT month FROM fact WHERE month IS NOT NULL)),
           suite AS (""" + body + """)
        SELECT model, "check", column_name, failures, failures = 0 AS passed FROM suite"""
    )


def energy_fact_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy fact rows that break a business rule."""
    return quality.energy_fact_rule_violations(Warehouse.open(spark, source_dir).stored_fact())


ENERGY_FACT_RULE_VIOLATIONS_SQL = with_layers(
    """SELECT country_code, month, demand_twh, carbon_intensity_gco2_per_kwh, renewable_share_pct,
         fossil_share_pct, nuclear_share_pct, total_emissions_mtco2
       FROM fact
       WHERE coalesce(demand_twh <= 0, false) OR coalesce(carbon_intensity_gco2_per_kwh <= 0, false)
          OR coalesce(renewable_share_pct NOT BETWEEN 0 AND 100, false)
          OR coalesce(fossil_share_pct NOT BETWEEN 0 AND 100, false)
          OR coalesce(nuclear_share_pct NOT BETWEEN 0 AND 100, false)
          OR coalesce(abs(renewable_share_pct + fossil_share_pct + nuclear_share_pct - 100) > 0.001, false)
          OR coalesce(total_emissions_mtco2 < 0, false)"""
)


def forecast_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored forecast rows whose prediction or errors disagree with a recomputation."""
    wh = Warehouse.open(spark, source_dir)
    return quality.forecast_rule_violations(wh.stored("fct_carbon_intensity_forecast"), wh.stored("fct_country_monthly_energy"))


FORECAST_RULE_VIOLATIONS_SQL = with_layers(
    """SELECT * FROM (WITH months AS (
         SELECT country_code, month, max(carbon_intensity_gco2_per_kwh) AS own, count(*) AS copies
         FROM fact WHERE carbon_intensity_gco2_per_kwh IS NOT NULL GROUP BY country_code, month),
       exp AS (SELECT *, lag(own) OVER (PARTITION BY country_code ORDER BY month) AS prev FROM months),
       j AS (
         SELECT f.*, CASE WHEN abs(f.predicted_carbon_intensity_gco2_per_kwh - e.prev) <= 1e-6 THEN e.prev
                          WHEN e.copies > 1 AND abs(f.predicted_carbon_intensity_gco2_per_kwh - e.own) <= 1e-6 THEN e.own
                          ELSE e.prev END AS expected_prediction
         FROM forecast f LEFT JOIN exp e ON e.country_code = f.country_code AND e.month = f.month)
       SELECT country_code, month, actual_carbon_intensity_gco2_per_kwh, predicted_carbon_intensity_gco2_per_kwh,
              expected_prediction, absolute_error_gco2_per_kwh, squared_error
       FROM j
       WHERE expected_prediction IS NULL
          OR coalesce(abs(predicted_carbon_intensity_gco2_per_kwh - expected_prediction) > 1e-6, false)
          OR coalesce(abs(absolute_error_gco2_per_kwh - abs(actual_carbon_intensity_gco2_per_kwh - predicted_carbon_intensity_gco2_per_kwh)) > 1e-6, false)
          OR coalesce(abs(squared_error - power(actual_carbon_intensity_gco2_per_kwh - predicted_carbon_intensity_gco2_per_kwh, 2)) > 1e-6, false)
          OR coalesce(absolute_error_gco2_per_kwh < 0, false) OR coalesce(squared_error < 0, false))"""
)


def grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated grain values in staged, rolled-up and fact models."""
    wh = Warehouse.open(spark, source_dir)
    wh.store_current()
    fact = wh.stored_fact()
    models = {
        "stg_electricity_generation": wh.staged("generation"),
        "stg_electricity_demand": wh.staged("demand"),
        "stg_power_sector_emissions": wh.staged("emissions"),
        "stg_carbon_intensity": wh.staged("intensity"),
        "int_generation_monthly": wh.generation_rollup(),
        "int_emissions_monthly": wh.emissions_rollup(),
        "fct_country_monthly_energy": fact,
        "fct_carbon_intensity_forecast": wh.stored_forecast(),
    }
    return quality.grain_violations(models)


def _grain_sql(model: str, table: str, with_source: bool) -> str:
    src = "energy_source" if with_source else "CAST(NULL AS VARCHAR)"
    grp = "country_code, month, energy_source" if with_source else "country_code, month"
    return (f"SELECT '{model}' AS model_name, country_code, month, {src} AS energy_source, count(*) AS row_count "
            f"FROM {table} GROUP BY {grp} HAVING count(*) > 1")


GRAIN_VIOLATIONS_SQL = with_layers(
    "\nUNION ALL\n".join(
        [
            _grain_sql("stg_electricity_generation", "stg_generation", True),
            _grain_sql("stg_electricity_demand", "stg_demand", False),
            _grain_sql("stg_power_sector_emissions", "stg_emissions", True),
            _grain_sql("stg_carbon_intensity", "stg_intensity", False),
            _grain_sql("int_generation_monthly", "int_generation", False),
            _grain_sql("int_emissions_monthly", "int_emissions", False),
            _grain_sql("fct_country_monthly_energy", "fact", False),
            _grain_sql("fct_carbon_intensity_forecast", "forecast", False),
        ]
    )
)


def forecast_relationship_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast rows whose area or month is missing from its dimension."""
    wh = Warehouse.open(spark, source_dir)
    return quality.forecast_relationship_failures(wh.stored_forecast(), wh.stored("dim_country"), wh.stored("dim_month"))


FORECAST_RELATIONSHIP_CHECK_SQL = with_layers(
    """SELECT country_code, month, 'country' AS missing FROM forecast f
       WHERE country_code IS NOT NULL AND country_code NOT IN (
         SELECT country_code FROM stg_demand WHERE country_code IS NOT NULL AND country_name IS NOT NULL)
       UNION ALL
       SELECT country_code, month, 'month' AS missing FROM forecast f
       WHERE month IS NOT NULL AND month NOT IN (SELECT DISTINCT month FROM fact WHERE month IS NOT NULL)"""
)


def missing_emissions_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy-fact area-months whose total emissions are missing."""
    fact = Warehouse.open(spark, source_dir).stored_fact()
    return fact.where(F.col("total_emissions_mtco2").isNull()).select(
        "country_code", "month", "demand_twh", "carbon_intensity_gco2_per_kwh", "total_emissions_mtco2"
    )


MISSING_EMISSIONS_ROWS_SQL = with_layers(
    "SELECT country_code, month, demand_twh, carbon_intensity_gco2_per_kwh, total_emissions_mtco2 "
    "FROM fact WHERE total_emissions_mtco2 IS NULL"
)


MART_TEST_SUITE_SQL = _suite_sql()
