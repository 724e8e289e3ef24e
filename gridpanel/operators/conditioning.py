"""Condition number of the fixed-effects design and a normality test of its residuals.

The design has one indicator column per area, so it is never built. Rotating
each area's rows turns its indicator into one row, sqrt(n) * (1, mean of the
other regressors), and leaves the rows' deviations from that mean. A
distributed QR factorisation reduces all deviations to one small triangle.
The design thus has the singular values of

    [[D, D V],
     [0, R ]]

with D = diag(sqrt(n)), V the area means and R the triangle. Its extreme
singular values come from Lanczos steps with products and solves of this
matrix. X'X is never formed, which would square the condition number and lose
half the digits of the smallest singular value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridpanel.operators.regression import FixedEffectsFit


def _triangles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The triangular QR factor of a task's rows, which are read batch by batch."""
    r = columns = None
    for batch in batches:
        rows = batch.to_numpy(dtype=float)
        columns = batch.columns
        r = np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")
    if r is not None:
        yield pd.DataFrame(r, columns=columns)


def triangular_factor(rows: DataFrame) -> np.ndarray:
    """R of the QR factorisation of all rows, whose columns are doubles without nulls.

    Each task sends one triangle on. A last task reduces these in the same way.
    """
    schema = ", ".join(f"{c} double" for c in rows.columns)
    parts = rows.mapInPandas(_triangles, schema).repartition(1).mapInPandas(_triangles, schema)
    r = np.array([tuple(row) for row in parts.collect()], dtype=float).reshape(-1, len(rows.columns))
    return np.linalg.qr(np.vstack([r, np.zeros((len(rows.columns), len(rows.columns)))]), mode="r")


def largest_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], size: int, tolerance: float = 1e-8) -> float:
    """Largest eigenvalue of a symmetric positive definite operator, by Lanczos steps.

    Stops when the eigenvector's residual is below ``tolerance`` times the eigenvalue. The
    eigenvalue's own error is of the order of the residual's square.
    """
    q = np.random.default_rng(0).standard_normal(size)
    basis, diagonal, beside = [q / np.linalg.norm(q)], [], []
    while True:
        w = apply(basis[-1])
        diagonal.append(float(basis[-1] @ w))
        known = np.array(basis)
        for _ in range(2):  # twice, so that rounding leaves nothing of the earlier directions
            w = w - known.T @ (known @ w)
        rest = float(np.linalg.norm(w))
        values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
        if len(basis) == size or rest * abs(vectors[-1, -1]) <= tolerance * values[-1]:
            return float(values[-1])
        beside.append(rest)
        basis.append(w / rest)


def condition_number(fit: FixedEffectsFit, resid: DataFrame) -> float:
    """Largest divided by smallest singular value of the design, one column per term, neither centred nor scaled.

    ``resid`` holds the rows with their area means, as ``fit.with_residuals`` returns them.
    """
    p = len(fit.terms)
    r = triangular_factor(resid.select(*[(F.col(f"x{i}") - F.col(f"_v{i}")).alias(f"x{i}") for i in range(p)]))
    if np.abs(np.diag(r)).min() == 0.0:
        raise ValueError("rank-deficient design")
    d, v, a = np.sqrt(fit.n_area), fit.v, len(fit.areas)
    r_inv = np.linalg.inv(r)

    def gram(z):  # M'M z
        top, low = d * (z[:a] + v @ z[a:]), r @ z[a:]
        return np.concatenate([d * top, v.T @ (d * top) + r.T @ low])

    def inverse_gram(z):  # (M'M)^-1 z, by a solve with M' and one with M
        top = z[:a] / d
        low = r_inv @ (r_inv.T @ (z[a:] - v.T @ z[:a]))
        return np.concatenate([top / d - v @ low, low])

    return math.sqrt(largest_eigenvalue(gram, a + p) * largest_eigenvalue(inverse_gram, a + p))


def omnibus(n: int, skew: float, kurtosis: float) -> tuple[float | None, float | None]:
    """D'Agostino and Pearson's K² of a sample's skewness and kurtosis (normal: 3), and its p-value.

    K² adds the squared z-scores of D'Agostino's test of skewness (1970) and of Anscombe and
    Glynn's test of kurtosis (1983). Both results are None for fewer than 8 values.
    """
    if n < 8:
        return None, None
    # Skewness: its fourth standardised moment under normality sets a Johnson S_U transform.
    spread = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    fourth = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2.0 * (fourth - 1.0)) - 1.0
    z_skew = math.asinh(skew / math.sqrt(spread) / math.sqrt(2.0 / (w2 - 1.0))) / math.sqrt(0.5 * math.log(w2))
    # Kurtosis: the cube root of a scaled chi-square with ``a`` degrees of freedom is nearly normal.
    mean = 3.0 * (n - 1) / (n + 1)
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / third * (2.0 / third + math.sqrt(1.0 + 4.0 / third ** 2))
    ratio = (1.0 - 2.0 / a) / (1.0 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(2.0 / (a - 4.0)))
    z_kurtosis = (1.0 - 2.0 / (9.0 * a) - math.copysign(abs(ratio) ** (1.0 / 3.0), ratio)) / math.sqrt(2.0 / (9.0 * a))
    k2 = z_skew ** 2 + z_kurtosis ** 2
    return k2, math.exp(-k2 / 2.0)
