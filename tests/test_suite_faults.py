"""The data-test suite catches planted faults and passes clean models."""

import datetime as dt

from pyspark.sql import functions as F

from gridpanel.operators.quality import run_suite
from gridpanel.operators.rollups import emissions_monthly, generation_monthly
from gridpanel.operators import marts

D = dt.date


def _models(spark, fault: str | None = None):
    # Made-up staged rows of two areas over three months.
    gen, dem, emi, inten = [], [], [], []
    for code, name in (("AA", "Alpha"), ("BB", "Beta")):
        for m in (D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)):
            gen += [(name, code, m, "Wind", 6.0, 60.0), (name, code, m, "Gas", 3.0, 30.0),
                    (name, code, m, "Nuclear", 1.0, 10.0), (name, code, m, "Net imports", -2.0, -20.0)]
            dem.append((name, code, m, 8.0))
            emi += [(name, code, m, "Gas", 1.2, 100.0)]
            inten.append((name, code, m, 120.0 + m.month))
    if fault == "null_demand":
        dem[0] = (dem[0][0], dem[0][1], dem[0][2], None)
    if fault == "negative_demand":
        dem[1] = (dem[1][0], dem[1][1], dem[1][2], -1.0)
    if fault == "unknown_code":
        dem.append(("Gamma", "ZZ", D(2024, 1, 1), 5.0))
    if fault == "second_spelling":
        gen.append(("Alpha Two", "AA", D(2024, 1, 1), "Wind", 1.0, 1.0))
        dem.append(("Alpha Two", "AA", D(2024, 2, 1), 8.0))
    s_gen = spark.createDataFrame(gen, "country_name string, country_code string, month date, energy_source string, "
                                       "generation_twh double, share_of_generation_pct double")
    s_dem = spark.createDataFrame(dem, "country_name string, country_code string, month date, demand_twh double")
    s_emi = spark.createDataFrame(emi, "country_name string, country_code string, month date, energy_source string, "
                                       "emissions_mtco2 double, share_of_emissions_pct double")
    s_int = spark.createDataFrame(inten, "country_name string, country_code string, month date, "
                                         "carbon_intensity_gco2_per_kwh double")
    g, e = generation_monthly(s_gen), emissions_monthly(s_emi)
    fact = marts.country_monthly_energy(s_dem, g, e, s_int)
    forecast = marts.persistence_forecast(fact)
    if fault == "bad_split":
        forecast = forecast.withColumn("evaluation_split", F.lit("Later"))
    if fault == "bad_prediction":
        forecast = forecast.withColumn("predicted_carbon_intensity_gco2_per_kwh", F.lit(1.0))
    models = {
        "stg_electricity_generation": s_gen, "stg_electricity_demand": s_dem, "stg_power_sector_emissions": s_emi,
        "stg_carbon_intensity": s_int, "int_generation_monthly": g, "int_emissions_monthly": e,
        "fct_country_monthly_energy": fact, "dim_country": marts.dim_country(s_dem), "dim_month": marts.dim_month(fact),
        "fct_carbon_intensity_forecast": forecast,
    }
    codes = spark.createDataFrame([("AA",), ("BB",)], "area_code string")
    return run_suite(models, codes)


def _failing(report):
    return {(r.model, r.check, r.column_name): r.failures for r in report.where("NOT passed").collect()}


def test_clean_models_pass(spark):
    assert _failing(_models(spark)) == {}


def test_planted_faults_are_caught(spark):
    f = _failing(_models(spark, "null_demand"))
    assert f[("stg_electricity_demand", "not_null", "demand_twh")] == 1
    assert f[("fct_country_monthly_energy", "not_null", "demand_twh")] == 1
    f = _failing(_models(spark, "negative_demand"))
    assert f[("fct_country_monthly_energy", "rules", None)] == 1
    f = _failing(_models(spark, "unknown_code"))
    assert f[("stg_electricity_demand", "accepted_values", "country_code")] == 1
    f = _failing(_models(spark, "second_spelling"))
    assert ("fct_country_monthly_energy", "grain", None) in f
    assert ("int_generation_monthly", "grain", None) in f
    assert f[("dim_country", "unique", "country_code")] == 1
    f = _failing(_models(spark, "bad_split"))
    assert f[("fct_carbon_intensity_forecast", "accepted_values", "evaluation_split")] == 4
    f = _failing(_models(spark, "bad_prediction"))
    assert f[("fct_carbon_intensity_forecast", "rules", None)] == 4
