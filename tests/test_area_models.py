"""Models of single areas against NumPy ridge fits of each area's rows."""

import numpy as np
import pandas as pd
import pytest

from gridpanel.operators.area_models import fit_areas, predict_areas
from gridpanel.operators.features import FEATURES, TARGET
from gridpanel.plans import forecast_jobs as fj
from gridpanel.plans.warehouse import Warehouse


def _ridge(train, rows, alpha=1.0):
    x, y = train[list(FEATURES)].to_numpy(float), train[TARGET].to_numpy(float)
    center, scale = x.mean(axis=0), x.std(axis=0)
    scale[np.ptp(x, axis=0) == 0] = 1.0
    z = (x - center) / scale
    b = np.linalg.solve(z.T @ z + alpha * np.eye(len(FEATURES)), z.T @ (y - y.mean()))
    return y.mean() + (rows[list(FEATURES)].to_numpy(float) - center) / scale @ b


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_area_models_match_numpy(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = fj.area_specific_forecast_models(spark, source).toPandas().set_index("country_code")
    frame = fj.split_frame(Warehouse.open(spark, source)).toPandas()
    pooled = fj.ridge_intensity_forecast(spark, source).toPandas().query("split == 'validation'")
    pooled_mae = (pooled.actual - pooled.predicted).abs().groupby(pooled.country_code).mean()
    areas = 0
    for code, rows in frame.groupby("country_code"):
        train, validation = rows[rows.split == "train"], rows[rows.split == "validation"]
        if train.empty or validation.empty:
            assert code not in got.index
            continue
        areas += 1
        errors = {
            "persistence": (validation[TARGET] - validation.carbon_intensity_lag_1).abs().mean(),
            "pooled": pooled_mae[code],
            "own": (validation[TARGET] - _ridge(train, validation)).abs().mean(),
        }
        row = got.loc[code]
        assert (row.train_rows, row.validation_rows) == (len(train), len(validation))
        for model, mae in errors.items():
            assert row[f"{model}_mae"] == pytest.approx(mae, rel=1e-7, abs=1e-7), (code, model)
        assert row.best == min(errors, key=errors.get)
    assert areas == len(got) > 0


def test_areas_do_not_touch_each_other(spark):
    """Made-up areas: ordinary, with a constant feature, with a single row; changing one changes no other."""
    rng = np.random.default_rng(3)
    rows = pd.DataFrame(rng.normal(300.0, 40.0, (81, len(FEATURES) + 1)), columns=[TARGET, *FEATURES])
    rows["country_code"] = ["AAA"] * 40 + ["BBB"] * 40 + ["CCC"]
    rows.loc[rows.country_code == "BBB", "nuclear_share_lag_1"] = 0.1

    def predicted(table):
        df = spark.createDataFrame(table).repartition(7)
        return predict_areas(fit_areas(df), df).toPandas().sort_values(list(FEATURES)).reset_index(drop=True)

    first = predicted(rows)
    for code, own in first.groupby("country_code"):
        assert own["own"].to_numpy() == pytest.approx(_ridge(own, own), rel=1e-9)
    changed = rows.copy()
    changed.loc[changed.country_code == "AAA", TARGET] *= 1000.0
    second = predicted(changed)
    others = first.country_code != "AAA"
    assert second.own[others].to_numpy() == pytest.approx(first.own[others].to_numpy(), rel=1e-12)
    assert not np.allclose(second.own[~others], first.own[~others])
