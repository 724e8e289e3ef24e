"""Forecasting features and linear models against independent NumPy solutions."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridpanel.operators import  linear
from gridpanel.operators.features import FEATURES, TARGET
from gridpanel.plans import forecast_jobs as fj
from gridpanel.plans.warehouse import Warehouse


def _frame(spark, source):
    df = fj.forecast_model_frame(spark, source).toPandas()
    df["month"] = pd.to_datetime(df["month"])
    return df


def _design(train, rows):
    x = train[list(FEATURES)].to_numpy(float)
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd <= 1e-12] = 1.0
    areas = sorted(train["country_code"].unique())

    def mat(df):
        z = (df[list(FEATURES)].to_numpy(float) - mu) / sd
        d = np.column_stack([(df["country_code"] == a).to_numpy(float) for a in areas])
        return np.column_stack([z, d])

    return mat(train), mat(rows)


def _fista(x, y, l1, l2, iters=50000):
    """Proximal gradient for 1/(2n)|y - b - Xw|^2 + l1 |w|_1 + l2/2 |w|^2 with an unpenalised intercept."""
    n = len(y)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    lip = np.linalg.eigvalsh(xc.T @ xc / n).max() + l2
    w = np.zeros(x.shape[1])
    z, t = w.copy(), 1.0
    for _ in range(iters):
        grad = xc.T @ (xc @ z - yc) / n + l2 * z
        w_new = z - grad / lip
        w_new = np.sign(w_new) * np.maximum(np.abs(w_new) - l1 / lip, 0.0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = w_new + (t - 1) / t_new * (w_new - w)
        if np.max(np.abs(w_new - w)) < 1e-13:
            w = w_new
            break
        w, t = w_new, t_new
    b = y.mean() - x.mean(axis=0) @ w
    return w, b


def test_model_frame_has_no_leakage(spark, sf001):
    df = _frame(spark, sf001)
    assert not df[[TARGET, *FEATURES]].isna().any().any()
    for code, g in df.groupby("country_code"):
        g = g.sort_values("month")
        # target month never feeds its own features: lag_1 is the previous row's target where rows are adjacent
        prev = g[TARGET].shift(1)
        adjacent = g["month"].diff().dt.days.between(27, 32)
        ok = (g["carbon_intensity_lag_1"] == prev) | ~adjacent | prev.isna()
        assert ok.all(), code


@pytest.mark.parametrize("spec", [
    linear.LinearSpec("ridge", 1.0), linear.LinearSpec("ridge", 100.0), linear.LinearSpec("lasso", 0.1),
    linear.LinearSpec("lasso", 1.0), linear.LinearSpec("elastic_net", 1.0, 0.5),
    linear.LinearSpec("elastic_net", 0.1, 0.25),
], ids=lambda s: s.label)
def test_linear_predictions_match_numpy(spark, sf001, spec):
    want = _numpy_predictions(_frame(spark, sf001), spec)
    wh = fj.Warehouse.open(spark, sf001)
    got = fj.linear_forecast(wh, spec).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    merged = got.merge(want[["country_code", "month", "pred"]], on=["country_code", "month"])
    assert len(merged) == len(got) == len(want)
    assert np.max(np.abs(merged["predicted"] - merged["pred"])) < 1e-4


def test_search_coefficients_give_the_winners_predictions(spark, sf001):
    search = fj.linear_grid_search_cv(spark, sf001).toPandas().sort_values("rank")
    assert len(search) == 27 and search["mean_cv_mae"].is_monotonic_increasing
    assert list(search["selected"]) == [True] + [False] * 26
    terms = fj.linear_search_coefficients(spark, sf001).toPandas()
    first = terms.iloc[0]
    assert (first["family"], first["alpha"]) == (search.iloc[0]["family"], search.iloc[0]["alpha"])
    spec = linear.LinearSpec(first["family"], first["alpha"], first["l1_ratio"])
    want = _numpy_predictions(_frame(spark, sf001), spec)
    by_term = terms[terms["country_code"].isna()].set_index("term")
    by_area = terms[terms["term"] == "area"].set_index("country_code")["coefficient"]
    got = by_term.loc["intercept", "coefficient"] + want["country_code"].map(by_area).fillna(0.0)
    for name in FEATURES:
        t = by_term.loc[name]
        got += t["coefficient"] * (want[name] - t["center"]) / t["scale"]
    assert np.max(np.abs(got - want["pred"])) < 1e-4


def _numpy_predictions(df, spec):
    """Rows before 2025 with the predictions of a model solved by NumPy on the rows before 2023."""
    train = df[df["month"] < "2023-01-01"]
    rows = df[df["month"] < "2025-01-01"]
    xt, xr = _design(train, rows)
    y = train[TARGET].to_numpy(float)
    if spec.family == "ridge":
        xc, yc = xt - xt.mean(axis=0), y - y.mean()
        w = np.linalg.solve(xc.T @ xc + spec.alpha * np.eye(xt.shape[1]), xc.T @ yc)
        b = y.mean() - xt.mean(axis=0) @ w
    else:
        rho = 1.0 if spec.family == "lasso" else spec.l1_ratio
        w, b = _fista(xt, y, spec.alpha * rho, spec.alpha * (1 - rho))
    return rows.assign(pred=xr @ w + b)


def test_unseen_area_gets_zero_indicator():
    st = linear.YearStats(
        n={2020: 4.0}, sx={2020: np.arange(9, dtype=float) * 4}, sxx={2020: np.eye(9) * 10 + 1},
        sy={2020: 8.0}, sxy={2020: np.ones(9)},
        area={(2020, "A"): (2.0, np.arange(9, dtype=float) * 2, 3.0), (2020, "B"): (2.0, np.arange(9, dtype=float) * 2, 5.0)},
    )
    model = linear.fit(st, [2020], linear.LinearSpec("ridge", 1.0))
    assert set(model.area_effects) == {"A", "B"}


@pytest.mark.parametrize("spec", [
    linear.LinearSpec("ridge", 1.0), linear.LinearSpec("lasso", 0.1), linear.LinearSpec("elastic_net", 0.1, 0.5),
], ids=lambda s: s.label)
def test_many_areas_fit_to_the_optimum(spec):
    """A made-up panel of 25,000 areas: no coefficient can lower the objective."""
    rng = np.random.default_rng(7)
    areas, months, k = 25_000, 4, len(FEATURES)
    level = rng.normal(0, 3, areas)
    x = rng.normal(size=(areas, months, k)) + level[:, None, None] / 3
    y = x @ np.linspace(-1, 2, k) + level[:, None] + rng.normal(size=(areas, months))
    flat = x.reshape(-1, k)
    st = linear.YearStats(
        n={2020: float(y.size)}, sx={2020: flat.sum(0)}, sxx={2020: flat.T @ flat}, sy={2020: y.sum()},
        sxy={2020: flat.T @ y.ravel()},
        area={(2020, f"{a:05d}"): (float(months), x[a].sum(0), y[a].sum()) for a in range(areas)},
    )
    model = linear.fit(st, [2020], spec)
    effects = np.array([model.area_effects[f"{a:05d}"] for a in range(areas)])
    rest = y - model.intercept - x @ model.weights - effects[:, None]
    scaled = (flat - model.center) / model.scale
    slopes = np.concatenate([scaled.T @ rest.ravel(), rest.sum(1)])
    coefficients = np.concatenate([model.weights * model.scale, effects])
    rho = {"ridge": 0.0, "lasso": 1.0}.get(spec.family, spec.l1_ratio)
    size = spec.alpha if spec.family == "ridge" else spec.alpha * y.size
    slopes -= size * (1 - rho) * coefficients
    on = coefficients != 0
    assert abs(rest.sum()) < 1e-3
    assert np.allclose(slopes[on], size * rho * np.sign(coefficients[on]), atol=1e-3)
    assert np.all(np.abs(slopes[~on]) <= size * rho + 1e-3)


def test_splits_and_folds(spark, sf001):
    summary = fj.forecast_split_summary(spark, sf001).toPandas().sort_values("split_order")
    assert summary["rows"].sum() == len(_frame(spark, sf001))
    assert summary["ordered_after_previous"].iloc[1:].all()
    folds = fj.expanding_fold_summary(spark, sf001).toPandas()
    assert list(folds["fold_year"]) == [2019, 2020, 2021, 2022]
    assert (folds["train_last_month"].dropna() < pd.to_datetime(
        folds.loc[folds["train_last_month"].notna(), "fold_year"].astype(str) + "-01-01").dt.date).all()


def _boosted(rows, taught, spec):
    """Boosted trees by trying every split on every distinct value and area."""
    x = np.column_stack([rows[list(FEATURES)].to_numpy(float), rows["country_code"].map(hash)])
    y, predicted = rows[TARGET].to_numpy(float), np.full(len(rows), rows[TARGET].to_numpy(float)[taught].mean())

    def grow(own, depth, residual):
        use = own & taught
        best = (1e-9, None)
        for k in range(x.shape[1]) if depth else ():
            for v in np.unique(x[use, k]):
                right = x[:, k] == v if k == x.shape[1] - 1 else x[:, k] > v
                a, b = residual[use & right], residual[use & ~right]
                if min(len(a), len(b)) >= max(1, spec.min_leaf):
                    gain = a.sum() ** 2 / len(a) + b.sum() ** 2 / len(b) - residual[use].sum() ** 2 / use.sum()
                    best = max(best, (gain, (k, v)), key=lambda t: t[0])
        if best[1] is None:
            return np.where(own, residual[use].mean(), 0)
        right = x[:, best[1][0]] == best[1][1] if best[1][0] == x.shape[1] - 1 else x[:, best[1][0]] > best[1][1]
        return grow(own & right, depth - 1, residual) + grow(own & ~right, depth - 1, residual)

    for _ in range(spec.trees):
        predicted = predicted + spec.learning_rate * grow(np.ones(len(rows), bool), spec.max_depth, y - predicted)
    return predicted


def test_errors_of_many_linear_models_come_from_one_pass(forest_rows):
    models = {n: [linear.LinearModel(linear.LinearSpec("ridge", a), a, np.full(len(FEATURES), a), np.zeros(0), np.ones(0), {"A1": 5.0 * a, "A3": -a})
                  for a in own] for n, own in (("a", (0.5, 1.0)), ("b", (2.0,)), ("none", (3.0,)))}
    got = linear.mean_errors(forest_rows, models, {"a": F.col("taught"), "b": ~F.col("taught"), "none": F.lit(None).cast("boolean")})
    for name, here in (("a", F.col("taught")), ("b", ~F.col("taught"))):
        rows, predicted = linear.with_predictions(forest_rows.where(here), {str(i): m for i, m in enumerate(models[name])})
        assert got[name] == pytest.approx(list(rows.agg(*[F.avg(F.abs(F.col(TARGET) - p)) for p in predicted.values()]).first()))
    assert got["none"] == [None]


@pytest.fixture(scope="module")
def forest_rows(spark):
    draw = np.random.default_rng(5)
    rows = pd.DataFrame(draw.normal(size=(1200, len(FEATURES))), columns=FEATURES)
    rows["country_code"] = [f"A{i % 15}" for i in range(1200)]
    rows[TARGET] = 3 * rows[FEATURES[0]] + 5 * (rows["country_code"] == "A4") + 0.1 * draw.normal(size=1200)
    rows["taught"] = np.arange(1200) % 3 > 0
    return spark.createDataFrame(rows).cache()


def _scores(rows):
    error = rows["actual"] - rows["predicted"]
    r2 = 1 - (error**2).sum() / ((rows["actual"] - rows["actual"].mean()) ** 2).sum()
    return [error.abs().mean(), np.sqrt((error**2).mean()), r2]


def _baseline_rows(spark, source):
    """Every baseline's forecasts, from the frame's lagged columns."""
    df = _frame(spark, source)
    names = {"persistence": "carbon_intensity_lag_1", "seasonal_naive": "carbon_intensity_lag_12",
             "three_month_mean": "carbon_intensity_rolling_3"}
    return pd.concat([df.assign(method=m, actual=df[TARGET], predicted=df[c]) for m, c in names.items()])


def test_baselines_and_final_test_scores(spark, sf001):
    want = _baseline_rows(spark, sf001)
    key = ["method", "country_code", "month"]
    got = fj.naive_baseline_forecasts(spark, sf001).toPandas().astype({"month": "datetime64[ns]"})
    columns = [*key, "actual", "predicted"]
    pd.testing.assert_frame_equal(got.sort_values(key, ignore_index=True)[columns],
                                  want.sort_values(key, ignore_index=True)[columns], check_dtype=False)
    final = want[want["month"] >= "2025-01-01"]
    for method, rows in final.groupby("method"):
        row = fj.final_test_evaluation(spark, sf001, method).first()
        assert (row["method"], row["rows"]) == (method, len(rows))
        assert np.allclose([row["mae"], row["rmse"], row["r_squared"]], _scores(rows))
        assert row["mean_error"] == pytest.approx((rows["actual"] - rows["predicted"]).mean())
    by_area = fj.final_test_by_area(spark, sf001).toPandas().sort_values("rank")
    areas = dict(list(final[final["method"] == "persistence"].groupby("country_code")))
    assert set(by_area["country_code"]) == set(areas) and by_area["mae"].is_monotonic_increasing
    for row in by_area.itertuples():
        assert np.allclose([row.mae, row.rmse, row.r_squared], _scores(areas[row.country_code]))
    with pytest.raises(ValueError, match="unknown method"):
        fj.final_test_evaluation(spark, sf001, "guess")


def test_linear_searches_rank_by_their_scores(spark, sf001):
    sweep = fj.linear_penalty_sweep(spark, sf001).toPandas().sort_values("rank")
    search = fj.linear_grid_search_cv(spark, sf001).toPandas().sort_values("rank")
    assert len(sweep) == 28 and sweep["mae"].is_monotonic_increasing
    assert len(search) == 27 and search["mean_cv_mae"].is_monotonic_increasing
    assert list(search["selected"]) == [True] + [False] * 26


def _check_next_month(spark, source, wh):
    """Forecasts for the coming month against features taken by hand from each area's last rows."""
    got = fj.next_month_intensity_forecast(spark, source).toPandas().set_index("country_code")
    fact = wh.stored_fact().toPandas().sort_values("month")
    width = fj.forecast_interval_backtest(spark, source).toPandas().set_index("country_code")["half_width"]
    model, seen = wh.extras["_linear_winner"], 0
    for code, area in fact.groupby("country_code"):
        if area["month"].duplicated().any():
            continue
        month, last = pd.Timestamp(area["month"].iloc[-1]) + pd.DateOffset(months=1), area.iloc[-1]
        intensity = area[TARGET].astype(float)
        values = [intensity.iloc[-1], intensity.iloc[-12] if len(area) >= 12 else np.nan, intensity.iloc[-3:].mean(skipna=False),
                  last["renewable_share_pct"], last["nuclear_share_pct"], last["demand_twh"], last["net_import_dependence_pct"],
                  np.sin(2 * np.pi * month.month / 12), np.cos(2 * np.pi * month.month / 12)]
        if pd.isna(values).any() or len(area) < 12:
            assert code not in got.index
            continue
        row, seen = got.loc[code], seen + 1
        assert pd.Timestamp(row["target_month"]) == month and row["persistence"] == values[0]
        assert row["linear"] == pytest.approx(model.intercept + model.weights @ values + model.area_effects.get(code, 0.0))
        assert np.isfinite([row["random_forest"], row["gradient_boosting"]]).all()
        if code in width.index:
            assert (row["persistence_low"], row["persistence_high"]) == (values[0] - width[code], values[0] + width[code])
    assert seen and seen <= len(got)
