"""Data checks over the models: each check is a DataFrame of failing rows
(empty when it passes), and the suite fuses them into one report.

Null and accepted-value checks of one model run as a single aggregate
(one scan per model, not one query per column). Comparisons follow
three-valued logic: a NULL operand is never a violation, and NULLs are
never replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridpanel.config import PERSISTENCE_METHOD, SPLIT_FINAL, SPLIT_TRAINING, SPLIT_VALIDATION

TOLERANCE = 1e-6
SHARE_SUM_TOLERANCE = 0.001

# Grain of each model, used by the grain checks.
GRAINS = {
    "stg_electricity_generation": ("country_code", "month", "energy_source"),
    "stg_electricity_demand": ("country_code", "month"),
    "stg_power_sector_emissions": ("country_code", "month", "energy_source"),
    "stg_carbon_intensity": ("country_code", "month"),
    "int_generation_monthly": ("country_code", "month"),
    "int_emissions_monthly": ("country_code", "month"),
    "fct_country_monthly_energy": ("country_code", "month"),
    "fct_carbon_intensity_forecast": ("country_code", "month"),
}

EMISSIONS_SUMS = ("renewable_emissions_mtco2", "fossil_emissions_mtco2", "nuclear_emissions_mtco2", "total_emissions_mtco2")

RULE_COLUMNS = (
    "country_code", "month", "demand_twh", "carbon_intensity_gco2_per_kwh", "renewable_share_pct",
    "fossil_share_pct", "nuclear_share_pct", "total_emissions_mtco2",
)


# Single checks -------------------------------------------------------------
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-null values outside ``values`` (a list, or a one-column DataFrame), counted."""
    c = F.col(column)
    if isinstance(values, DataFrame):
        allowed = values.select(values.columns[0]).distinct().toDF("_allowed")
        outside = df.where(c.isNotNull()).join(allowed, c == F.col("_allowed"), "left_anti")
    else:
        outside = df.where(c.isNotNull() & ~c.isin(*values))
    return outside.groupBy(column).count()


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_grain(df: DataFrame, keys) -> DataFrame:
    """Grain values occurring more than once, with ``row_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def grain_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated grain values of every model, stacked with the model name."""
    parts = []
    for name, keys in GRAINS.items():
        if name not in models:
            continue
        g = check_grain(models[name], keys)
        src = F.col("energy_source") if "energy_source" in keys else F.lit(None).cast("string")
        parts.append(
            g.select(
                F.lit(name).alias("model_name"), "country_code", "month", src.alias("energy_source"),
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def energy_fact_rule_violations(fact: DataFrame) -> DataFrame:
    """Fact rows breaking a business rule (repeats kept)."""
    share_cols = ["renewable_share_pct", "fossil_share_pct", "nuclear_share_pct"]
    outside = [~F.col(c).between(0, 100) for c in share_cols]
    total = F.col("renewable_share_pct") + F.col("fossil_share_pct") + F.col("nuclear_share_pct")
    conds = [
        F.col("demand_twh") <= 0,
        F.col("carbon_intensity_gco2_per_kwh") <= 0,
        *outside,
        F.abs(total - 100) > SHARE_SUM_TOLERANCE,
        F.col("total_emissions_mtco2") < 0,
    ]
    # A NULL comparison is not a violation: coalesce each test to false, never the values.
    any_true = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])
    return fact.where(any_true).select(*RULE_COLUMNS)


def expected_persistence(fact: DataFrame) -> DataFrame:
    """Independently recomputed persistence prediction per (country_code, month).

    Intensity is unique per area and month in the fact (it comes from the
    staged intensity), so the previous non-null month is found over the
    distinct months. ``copies`` counts fact rows of the month: a month the
    fact repeats also admits the month's own value as a prediction for its
    later copies.
    """
    w = Window.partitionBy("country_code").orderBy("month")
    months = (
        fact.where(F.col("carbon_intensity_gco2_per_kwh").isNotNull())
        .groupBy("country_code", "month")
        .agg(F.max("carbon_intensity_gco2_per_kwh").alias("_own"), F.count(F.lit(1)).alias("_copies"))
    )
    return months.withColumn("_prev", F.lag("_own").over(w))


def forecast_rule_violations(forecast: DataFrame, fact: DataFrame) -> DataFrame:
    exp = expected_persistence(fact)
    pred = F.col("predicted_carbon_intensity_gco2_per_kwh")
    actual = F.col("actual_carbon_intensity_gco2_per_kwh")
    matches_prev = F.abs(pred - F.col("_prev")) <= TOLERANCE
    expected = (
        F.when(matches_prev, F.col("_prev"))
        .when((F.col("_copies") > 1) & (F.abs(pred - F.col("_own")) <= TOLERANCE), F.col("_own"))
        .otherwise(F.col("_prev"))
    )
    joined = forecast.join(exp, ["country_code", "month"], "left").withColumn("expected_prediction", expected)
    err = actual - pred
    bad = [
        F.col("expected_prediction").isNull(),
        F.abs(pred - F.col("expected_prediction")) > TOLERANCE,
        F.abs(F.col("absolute_error_gco2_per_kwh") - F.abs(err)) > TOLERANCE,
        F.abs(F.col("squared_error") - err * err) > TOLERANCE,
        F.col("absolute_error_gco2_per_kwh") < 0,
        F.col("squared_error") < 0,
    ]
    any_bad = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in bad])
    return joined.where(any_bad).select(
        "country_code", "month", "actual_carbon_intensity_gco2_per_kwh", "predicted_carbon_intensity_gco2_per_kwh",
        "expected_prediction", "absolute_error_gco2_per_kwh", "squared_error",
    )


def forecast_relationship_failures(forecast: DataFrame, dim_country: DataFrame, dim_month: DataFrame) -> DataFrame:
    country = check_relationships(forecast, "country_code", dim_country, "country_code").select(
        "country_code", "month", F.lit("country").alias("missing")
    )
    month = check_relationships(forecast, "month", dim_month, "month_start").select(
        "country_code", "month", F.lit("month").alias("missing")
    )
    return country.unionByName(month)


# The suite ------------------------------------------------------------------
SUITE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("check", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
    ]
)


def _fused_column_checks(name: str, df: DataFrame, not_null, accepted: dict, codes: DataFrame | None) -> DataFrame:
    """All not-null and accepted-value checks of one model in one aggregate."""
    aggs, labels = [], []
    src = df
    if "country_code" in accepted and codes is not None:
        allowed = codes.select(F.col(codes.columns[0]).alias("_allowed_code")).distinct()
        src = src.join(allowed, src["country_code"] == F.col("_allowed_code"), "left")
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{len(aggs)}"))
        labels.append(("not_null", c))
    for c, values in accepted.items():
        if c == "country_code":
            bad = F.col(c).isNotNull() & F.col("_allowed_code").isNull()
        else:
            bad = F.col(c).isNotNull() & ~F.col(c).isin(*values)
        aggs.append(F.count_if(bad).alias(f"av_{len(aggs)}"))
        labels.append(("accepted_values", c))
    row = src.agg(*aggs)
    stack = ", ".join(f"'{chk}', '{col}', `{a}`" for (chk, col), a in zip(labels, row.columns))
    return row.selectExpr(f"stack({len(labels)}, {stack}) AS (check, column_name, failures)").select(
        F.lit(name).alias("model"), "check", "column_name", F.col("failures").cast("bigint")
    )


def _count_as(name: str, check: str, column: str | None, failing: DataFrame) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("model"), F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column_name"), "failures",
    )


def run_suite(models: dict[str, DataFrame], active_codes: DataFrame) -> DataFrame:
    """Evaluate the declared tests over the ten models.

    ``models`` maps model names to DataFrames; ``active_codes`` is the
    one-column list of accepted area codes. Returns one row per model,
    check and column with the failure count and ``passed``.
    """
    parts = []
    for name, df in models.items():
        cols = df.columns
        if name.startswith("stg_"):
            not_null = [c for c in cols if c != "country_name"]
        elif name == "fct_country_monthly_energy":
            not_null = [c for c in cols if c not in EMISSIONS_SUMS]
        else:
            not_null = list(cols)
        accepted = {}
        if "country_code" in cols:
            accepted["country_code"] = None
        if name == "dim_month":
            accepted["calendar_month_number"] = list(range(1, 13))
            accepted["calendar_quarter"] = ["Q1", "Q2", "Q3", "Q4"]
        if name == "fct_carbon_intensity_forecast":
            accepted["evaluation_split"] = [SPLIT_TRAINING, SPLIT_VALIDATION, SPLIT_FINAL]
            accepted["forecast_method"] = [PERSISTENCE_METHOD]
        parts.append(_fused_column_checks(name, df, not_null, accepted, active_codes))

    uniques = {"dim_country": ("country_code", "country_name"), "dim_month": ("month_key", "month_start", "year_month")}
    for name, cols in uniques.items():
        for c in cols:
            parts.append(_count_as(name, "unique", c, check_unique(models[name], c)))

    fc = models["fct_carbon_intensity_forecast"]
    parts.append(_count_as("fct_carbon_intensity_forecast", "relationships", "country_code",
                           check_relationships(fc, "country_code", models["dim_country"], "country_code")))
    parts.append(_count_as("fct_carbon_intensity_forecast", "relationships", "month",
                           check_relationships(fc, "month", models["dim_month"], "month_start")))
    for name, keys in GRAINS.items():
        parts.append(_count_as(name, "grain", None, check_grain(models[name], keys)))
    fact = models["fct_country_monthly_energy"]
    parts.append(_count_as("fct_country_monthly_energy", "rules", None, energy_fact_rule_violations(fact)))
    parts.append(_count_as("fct_carbon_intensity_forecast", "rules", None, forecast_rule_violations(fc, fact)))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def mart_test_suite(wh) -> DataFrame:
    """The suite over a warehouse's models (marts read back from storage)."""
    from gridpanel.operators import rollups

    wh.store_current()
    stg = {d: wh.staged(d) for d in ("generation", "demand", "emissions", "intensity")}
    models = {
        "stg_electricity_generation": stg["generation"],
        "stg_electricity_demand": stg["demand"],
        "stg_power_sector_emissions": stg["emissions"],
        "stg_carbon_intensity": stg["intensity"],
        "int_generation_monthly": rollups.generation_monthly(stg["generation"], wh.cfg),
        "int_emissions_monthly": rollups.emissions_monthly(stg["emissions"], wh.cfg),
        "fct_country_monthly_energy": wh.stored("fct_country_monthly_energy"),
        "dim_country": wh.stored("dim_country"),
        "dim_month": wh.stored("dim_month"),
        "fct_carbon_intensity_forecast": wh.stored("fct_carbon_intensity_forecast"),
    }
    return run_suite(models, wh.expected_codes())
