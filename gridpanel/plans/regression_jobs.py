"""Jobs of the panel regressions: fixed-effects OLS of carbon intensity and of
emissions, robust inference, diagnostics and a temporal holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridpanel.operators import regression as rg
from gridpanel.operators.conditioning import condition_number, omnibus
from gridpanel.operators.metrics import regression_metrics
from gridpanel.operators.ranking import asc, global_rank
from gridpanel.plans.warehouse import Warehouse

INTENSITY = "carbon_intensity_gco2_per_kwh"
INTENSITY_REGRESSORS = ["renewable_share_pct", "nuclear_share_pct"]
EMISSIONS = "total_emissions_mtco2"
EMISSIONS_REGRESSORS = ["renewable_share_pct", "nuclear_share_pct", "domestic_generation_twh"]


def _sample(wh: Warehouse, response: str, regressors: list[str], last_month) -> DataFrame:
    fact = wh.stored_fact()
    cond = F.col("month").between(F.lit(wh.cfg.complete_from), F.lit(last_month)) & F.col("country_code").isNotNull()
    for c in [response, *regressors]:
        cond = cond & F.col(c).isNotNull()
    return fact.where(cond)


def _intensity(wh: Warehouse):
    key = "_intensity_ols"
    if key not in wh.extras:
        rows, terms = rg.design(_sample(wh, INTENSITY, INTENSITY_REGRESSORS, wh.cfg.complete_to), INTENSITY,
                                INTENSITY_REGRESSORS, wh.cfg.trend_base_year)
        rows = wh.stored_once("intensity_ols_design", lambda: rows)
        wh.extras[key] = (rows, terms) + rg.ols_table(rows, terms)
    return wh.extras[key]


def intensity_fixed_effects_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carbon intensity on renewable and nuclear share, area and month effects and a trend (classical inference)."""
    return _intensity(Warehouse.open(spark, source_dir))[4]


def intensity_ols_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit statistics and residual diagnostics of the intensity regression."""
    _rows, _terms, fit, resid, _table = _intensity(Warehouse.open(spark, source_dir))
    return rg.diagnostics(fit, resid)


def intensity_ols_driscoll_kraay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The intensity regression with Driscoll-Kraay standard errors (Bartlett, twelve lags)."""
    wh = Warehouse.open(spark, source_dir)
    _rows, _terms, fit, resid, _table = _intensity(wh)
    return rg.driscoll_kraay(fit, resid, wh.cfg.hac_lags)


def _emissions(wh: Warehouse) -> tuple[rg.FixedEffectsFit, DataFrame]:
    """Fit of the emissions regression and its rows with residuals."""
    key = "_emissions_ols"
    if key not in wh.extras:
        rows, terms = rg.design(_sample(wh, EMISSIONS, EMISSIONS_REGRESSORS, wh.cfg.emissions_to), EMISSIONS,
                                EMISSIONS_REGRESSORS, wh.cfg.trend_base_year)
        rows = wh.stored_once("emissions_ols_design", lambda: rows)
        fit = rg.fit_fixed_effects(rows, terms)
        wh.extras[key] = fit, fit.with_residuals(rows)
    return wh.extras[key]


def emissions_drivers_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total emissions on shares, domestic generation, area and month effects and trend (Driscoll-Kraay)."""
    wh = Warehouse.open(spark, source_dir)
    return rg.driscoll_kraay(*_emissions(wh), wh.cfg.hac_lags)


def regression_normality_and_conditioning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Omnibus normality test of the residuals and condition number of the design, for both regressions.

    With normal residuals, small p-values are rare. A large condition number warns that
    coefficients depend on small changes of the data.
    """
    wh = Warehouse.open(spark, source_dir)
    fits = {"carbon_intensity": _intensity(wh)[2:4], "total_emissions": _emissions(wh)}
    data = [
        (model, fit.n, fit.k, *omnibus(fit.n, *rg.residual_shape(resid)), condition_number(fit, resid))
        for model, (fit, resid) in fits.items()
    ]
    return spark.createDataFrame(data, "model string, nobs bigint, terms int, omnibus double, omnibus_p_value double, "
                                       "condition_number double")


def holdout_predictions(wh: Warehouse) -> DataFrame:
    key = "_ols_holdout"
    if key in wh.extras:
        return wh.extras[key]
    rows, terms, *_ = _intensity(wh)
    cut = F.lit(wh.cfg.ols_holdout_from)
    train, test = rows.where(F.col("month") < cut), rows.where(F.col("month") >= cut)
    unseen_area = test.join(train.select("country_code").distinct(), "country_code", "left_anti")
    cal = F.month("month").alias("_cm")
    unseen_month = test.select(cal).distinct().join(train.select(cal).distinct(), "_cm", "left_anti")
    if not unseen_area.isEmpty() or not unseen_month.isEmpty():
        raise ValueError("a test row's area or calendar month has no training row")
    fit = rg.fit_fixed_effects(train, terms)
    scored = fit.with_residuals(rows).select(
        "country_code", "month", F.when(F.col("month") < cut, "train").otherwise("test").alias("split"),
        F.col("y").alias("actual"), F.col("fitted").alias("predicted"),
    )
    wh.extras[key] = scored
    return scored


def intensity_ols_holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The intensity regression fitted before 2024, predicting every sample row."""
    return holdout_predictions(Warehouse.open(spark, source_dir))


def ols_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """R², MAE, RMSE and mean error of the holdout regression for the training and test splits."""
    m = regression_metrics(holdout_predictions(Warehouse.open(spark, source_dir)), by=("split",))
    return m.select("split", "rows", "mean_error", "mae", "rmse", "r_squared")


def ols_holdout_metrics_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout test metrics of the intensity regression per area, ranked by MAE."""
    test = holdout_predictions(Warehouse.open(spark, source_dir)).where(F.col("split") == "test")
    m = regression_metrics(test, by=("country_code",)).withColumnRenamed("rows", "observations")
    ranked = global_rank(m, [asc("mae"), asc("country_code")])
    return ranked.select("rank", "country_code", "observations", "mean_error", "mae", "rmse", "r_squared")


def actual_vs_predicted_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-ordered actual and predicted intensity per area: regression holdout and persistence final test."""
    wh = Warehouse.open(spark, source_dir)
    ols = holdout_predictions(wh).where(F.col("split") == "test").select(
        F.lit("ols_holdout").alias("source"), "country_code", "month", "actual", "predicted")
    fc = wh.stored_forecast().where(F.col("evaluation_split") == "Final test").select(
        F.lit("persistence_final_test").alias("source"), "country_code", "month",
        F.col("actual_carbon_intensity_gco2_per_kwh").alias("actual"),
        F.col("predicted_carbon_intensity_gco2_per_kwh").alias("predicted"))
    both = ols.unionByName(fc)
    w = Window.partitionBy("source", "country_code").orderBy("month")
    return both.select("source", "country_code", F.row_number().over(w).cast("int").alias("position"), "month",
                       "actual", "predicted")
