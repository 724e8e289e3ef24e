"""Fixed-effects regressions against dense NumPy solutions of the same design."""

import math

import numpy as np
import pandas as pd
import pytest

from gridpanel.functions.distributions import betainc, t_quantile, t_two_sided_p
from gridpanel.operators.conditioning import condition_number, omnibus
from gridpanel.operators.regression import FixedEffectsFit, design as design_rows
from gridpanel.plans import regression_jobs as rj
from gridpanel.plans.reference_sql import with_layers
from tests.compare import duckdb_frame


def _dense(source, response, regressors, last):
    cols = ", ".join(["country_code", "month", response] + regressors)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in [response] + regressors)
    df = duckdb_frame(source, with_layers(
        f"SELECT {cols} FROM fact WHERE month BETWEEN DATE '2016-01-01' AND DATE '{last}' "
        f"AND country_code IS NOT NULL AND {cond}"))
    df["month"] = pd.to_datetime(df["month"])
    m = df["month"].dt.month
    cols = {"Intercept": np.ones(len(df))}
    for r in regressors:
        cols[r] = df[r].to_numpy(float)
    cols["time_index"] = ((df["month"].dt.year - 2016) * 12 + m - 1).to_numpy(float)
    for k in range(2, 13):
        cols[f"calendar_month_{k}"] = (m == k).to_numpy(float)
    areas = sorted(df["country_code"].unique(), key=lambda s: s.encode())
    for a in areas[1:]:
        cols[f"area_{a}"] = (df["country_code"] == a).to_numpy(float)
    x = np.column_stack(list(cols.values()))
    y = df[response].to_numpy(float)
    return df, list(cols), x, y


def _dk(x, y, beta, months, lags=12):
    e = y - x @ beta
    n, k = x.shape
    periods = sorted(set(months))
    idx = {p: i for i, p in enumerate(periods)}
    h = np.zeros((len(periods), k))
    for row, mo in enumerate(months):
        h[idx[mo]] += x[row] * e[row]
    s = h.T @ h
    for j in range(1, lags + 1):
        gj = h[j:].T @ h[:-j]
        s += (1 - j / (lags + 1)) * (gj + gj.T)
    xtx_inv = np.linalg.inv(x.T @ x)
    t = len(periods)
    c = t / (t - 1) * (n - 1) / (n - k)
    return np.sqrt(np.diag(c * xtx_inv @ s @ xtx_inv))


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_intensity_ols_matches_numpy(spark, request, folder):
    source = request.getfixturevalue(folder)
    df, terms, x, y = _dense(source, "carbon_intensity_gco2_per_kwh", ["renewable_share_pct", "nuclear_share_pct"],
                             "2025-12-01")
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    n, k = x.shape
    e = y - x @ beta
    se = np.sqrt(e @ e / (n - k) * np.diag(np.linalg.inv(x.T @ x)))
    got = rj.intensity_fixed_effects_ols(spark, source).toPandas().set_index("term")
    assert sorted(got.index) == sorted(terms)
    for i, term in enumerate(terms):
        assert got.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert got.loc[term, "std_error"] == pytest.approx(se[i], rel=1e-6, abs=1e-9)
    dk = rj.intensity_ols_driscoll_kraay(spark, source).toPandas().set_index("term")
    want = _dk(x, y, beta, list(df["month"]))
    for i, term in enumerate(terms):
        assert dk.loc[term, "std_error"] == pytest.approx(want[i], rel=1e-6, abs=1e-9), term
    diag = dict(rj.intensity_ols_diagnostics(spark, source).toPandas().values)
    sst = ((y - y.mean()) ** 2).sum()
    assert diag["r_squared"] == pytest.approx(1 - (e @ e) / sst, rel=1e-9)
    order = np.lexsort((df["month"].to_numpy(), df["country_code"].to_numpy()))
    eo = e[order]
    if not df.duplicated(["country_code", "month"]).any():
        assert diag["durbin_watson"] == pytest.approx(((eo[1:] - eo[:-1]) ** 2).sum() / (e @ e), rel=1e-9)


def test_emissions_dk_matches_numpy(spark, sf001):
    regs = ["renewable_share_pct", "nuclear_share_pct", "domestic_generation_twh"]
    df, terms, x, y = _dense(sf001, "total_emissions_mtco2", regs, "2026-06-01")
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = rj.emissions_drivers_ols(spark, sf001).toPandas().set_index("term")
    want = _dk(x, y, beta, list(df["month"]))
    for i, term in enumerate(terms):
        assert got.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got.loc[term, "std_error"] == pytest.approx(want[i], rel=1e-6, abs=1e-10), term


def test_distributions():
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07339, abs=1e-5)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert math.isclose(t_quantile(0.975, 1e6), 1.959966, abs_tol=1e-5)


def test_holdout(spark, sf001):
    pred = rj.intensity_ols_holdout_predictions(spark, sf001).toPandas()
    assert set(pred["split"]) == {"train", "test"}
    m = rj.ols_holdout_metrics(spark, sf001).toPandas().set_index("split")
    t = pred[pred.split == "test"]
    err = t["actual"] - t["predicted"]
    assert m.loc["test", "mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
    by = rj.ols_holdout_metrics_by_area(spark, sf001).toPandas().sort_values("rank")
    assert list(by["mae"]) == sorted(by["mae"])
    series = rj.actual_vs_predicted_series(spark, sf001).toPandas()
    assert set(series["source"]) == {"ols_holdout", "persistence_final_test"}


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_normality_and_conditioning_match_numpy(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = rj.regression_normality_and_conditioning(spark, source).toPandas().set_index("model")
    samples = {
        "carbon_intensity": (rj.INTENSITY, rj.INTENSITY_REGRESSORS, "2025-12-01"),
        "total_emissions": (rj.EMISSIONS, rj.EMISSIONS_REGRESSORS, "2026-06-01"),
    }
    assert set(got.index) == set(samples)
    for model, sample in samples.items():
        _df, _terms, x, y = _dense(source, *sample)
        assert (got.loc[model, "nobs"], got.loc[model, "terms"]) == x.shape
        assert got.loc[model, "condition_number"] == pytest.approx(np.linalg.cond(x), rel=1e-8)
        e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        e = e - e.mean()
        k2, p = omnibus(len(e), (e ** 3).mean() / (e ** 2).mean() ** 1.5, (e ** 4).mean() / (e ** 2).mean() ** 2)
        assert got.loc[model, "omnibus"] == pytest.approx(k2, rel=1e-6)
        assert got.loc[model, "omnibus_p_value"] == pytest.approx(p, rel=1e-4, abs=1e-12)


def test_omnibus_is_chi_square_for_normal_samples():
    """K² of normal samples exceeds the 5 % point of its distribution in about 5 % of them, at every size."""
    rng = np.random.default_rng(5)
    for n in (20, 100, 1000):
        e = rng.standard_normal((20000, n))
        e -= e.mean(axis=1, keepdims=True)
        m2, m3, m4 = ((e ** k).mean(axis=1) for k in (2, 3, 4))
        p = np.array([omnibus(n, s, k)[1] for s, k in zip(m3 / m2 ** 1.5, m4 / m2 ** 2)])
        assert 0.04 < (p < 0.05).mean() < 0.07
    assert omnibus(7, 0.1, 3.0) == (None, None)
    assert omnibus(100, 0.5, 3.0)[0] == pytest.approx(omnibus(100, -0.5, 3.0)[0])


def test_condition_number_keeps_its_digits(spark):
    """A regressor that nearly repeats the trend: X'X would have a condition number of 1e17."""
    rng = np.random.default_rng(1)
    months = pd.date_range("2016-01-01", periods=60, freq="MS")
    rows = [(area, m.date(), float(rng.normal()), i + 2e-6 * float(rng.normal()))
            for area in ("AAA", "BBB", "CCC") for i, m in enumerate(months)]
    table = spark.createDataFrame(rows, "country_code string, month date, y double, near double").repartition(5)
    design, terms = design_rows(table, "y", ["near"], 2016)
    local = design.toPandas()
    x = np.column_stack([local[f"x{i}"] for i in range(len(terms))] + [local.country_code == a for a in ("BBB", "CCC")])
    means = local.groupby("country_code")[[f"x{i}" for i in range(len(terms))]].mean().loc[["BBB", "CCC"]].to_numpy()
    fit = FixedEffectsFit(terms, "AAA", ["BBB", "CCC"], np.zeros(len(terms)), np.zeros(2), None, means,
                          np.array([60.0, 60.0]), 180, 0.0, 0.0)
    want = np.linalg.cond(x.astype(float))
    assert want > 1e7
    assert condition_number(fit, fit.with_residuals(design)) == pytest.approx(want, rel=1e-6)
