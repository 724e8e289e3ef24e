"""A ridge model of its own for every area.

One aggregate reduces an area's rows to means, deviations and covariances.
Tasks then solve the small systems of many areas at a time, so neither rows
nor models pass through the driver. Spark's covariances are updated around the
running mean and keep their digits where sums of squares would cancel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridpanel.operators.features import FEATURES, TARGET

K = len(FEATURES)
PAIRS = [(i, j) for i in range(K) for j in range(i, K)]


def fit_areas(train: DataFrame, alpha: float = 1.0) -> DataFrame:
    """(country_code, train_rows, intercept, weights) of every area with rows.

    Minimises sum (y - f)^2 + alpha * |b|^2 over the area's own rows. Features are centred by
    the area's mean and divided by its population standard deviation; a constant one is only
    centred and thus gets no weight. The intercept is free. Weights apply to raw features.
    """
    moments = train.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg(TARGET).alias("target"),
        F.array(*[F.avg(c) for c in FEATURES]).alias("means"),
        F.array(*[F.covar_pop(c, TARGET) for c in FEATURES]).alias("with_target"),
        F.array(*[F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in PAIRS]).alias("among"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(PAIRS).T
        for areas in batches:
            if areas.empty:
                continue
            n = areas["train_rows"].to_numpy(dtype=float)
            means, with_target, among = (np.stack(areas[c].to_list()) for c in ("means", "with_target", "among"))
            covariance = np.empty((len(areas), K, K))
            covariance[:, rows, columns] = covariance[:, columns, rows] = among
            deviation = np.sqrt(np.maximum(np.einsum("aii->ai", covariance), 0.0))
            # Rounding alone can leave a constant feature a trace of deviation.
            constant = deviation <= 1e-12 * np.maximum(1.0, np.abs(means))
            scale = np.where(constant, 1.0, deviation)
            left = n[:, None, None] * covariance / (scale[:, :, None] * scale[:, None, :]) + alpha * np.eye(K)
            right = n[:, None] * np.where(constant, 0.0, with_target) / scale
            weights = np.linalg.solve(left, right[:, :, None])[:, :, 0] / scale
            yield pd.DataFrame({
                "country_code": areas["country_code"], "train_rows": areas["train_rows"],
                "intercept": areas["target"].to_numpy() - np.einsum("ai,ai->a", weights, means), "weights": list(weights),
            })

    return moments.mapInPandas(solve, "country_code string, train_rows bigint, intercept double, weights array<double>")


def predict_areas(models: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of areas that have a model, with ``train_rows`` and the prediction ``own``."""
    own = F.col("intercept")
    for i, name in enumerate(FEATURES):
        own = own + F.col("weights")[i] * F.col(name)
    return rows.join(models, "country_code").withColumn("own", own).drop("intercept", "weights")
