"""Penalised linear forecasts (ridge, lasso, elastic net) from Gram statistics.

Spark reduces the model frame once to sufficient statistics per calendar
year: counts, sums and cross-products of the nine numeric features and the
target, and per-area sums for the one-hot area block (whose Gram block is
diagonal). A training set that is a union of years, such as an expanding
fold, is then a sum of those statistics. Areas never share a row, so for given
feature weights each area's effect has a closed form: ridge reduces to one
system of 10 unknowns, and lasso and elastic net to coordinate descent over the
features with all area effects updated at once. Only arrays of areas x 9
numbers reach the driver; predictions are column expressions run by Spark, and the errors of
a search's many candidates are added up by tasks that read the rows once.

Features are centred by their training mean and divided by their training
population standard deviation (left unscaled when that is 0); each
training area gets a 0/1 indicator, none dropped, all zero for an unseen
area. The intercept is not penalised. Objectives:

* ridge:       sum (y - f)^2 + alpha * |b|^2
* lasso:       1/(2n) sum (y - f)^2 + alpha * |b|_1
* elastic net: 1/(2n) sum (y - f)^2 + alpha * rho * |b|_1 + alpha * (1 - rho) / 2 * |b|^2
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridpanel.operators.features import FEATURES, TARGET

K = len(FEATURES)


@dataclass(frozen=True)
class LinearSpec:
    family: str  # 'ridge', 'lasso' or 'elastic_net'
    alpha: float
    l1_ratio: float | None = None

    @property
    def label(self) -> str:
        if self.family == "elastic_net":
            return f"elastic_net alpha={self.alpha:g} l1_ratio={self.l1_ratio:g}"
        return f"{self.family} alpha={self.alpha:g}"


@dataclass
class LinearModel:
    spec: LinearSpec
    intercept: float  # on the raw feature scale
    weights: np.ndarray  # per raw feature
    center: np.ndarray  # training mean per feature
    scale: np.ndarray  # training deviation per feature, 1 where it is 0
    area_effects: dict[str, float] = field(default_factory=dict)

    def predict_numeric(self) -> Column:
        """Intercept plus the numeric features' part of the prediction."""
        expr = F.lit(float(self.intercept))
        for w, name in zip(self.weights, FEATURES):
            expr = expr + F.lit(float(w)) * F.col(name)
        return expr

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as a table of one row."""
        numbers = (part.tolist() for part in (self.weights, self.center, self.scale))
        row = (self.spec.family, float(self.spec.alpha), self.spec.l1_ratio, float(self.intercept), *numbers, {a: float(v) for a, v in self.area_effects.items()})
        schema = ("family string, alpha double, l1_ratio double, intercept double, weights array<double>, "
                  "center array<double>, scale array<double>, area_effects map<string, double>")
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        r = spark.read.parquet(path).first()
        return cls(LinearSpec(r.family, r.alpha, r.l1_ratio), r.intercept, *(np.array(r[n]) for n in ("weights", "center", "scale")), r.area_effects)


@dataclass
class YearStats:
    """Sufficient statistics of the model frame by calendar year."""

    n: dict[int, float]
    sx: dict[int, np.ndarray]
    sxx: dict[int, np.ndarray]
    sy: dict[int, float]
    sxy: dict[int, np.ndarray]
    area: dict[tuple[int, str], tuple[float, np.ndarray, float]]  # (count, feature sums, target sum)


def year_stats(frame: DataFrame) -> YearStats:
    year = F.year("month").alias("year")
    x = [F.col(c) for c in FEATURES]
    y = F.col(TARGET)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(K)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(K)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(K) for j in range(i, K)]
    num = {r["year"]: r for r in frame.groupBy(year).agg(*aggs).collect()}
    per_area = frame.groupBy(year, "country_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), *[F.sum(x[i]).alias(f"sx{i}") for i in range(K)]
    ).collect()
    st = YearStats({}, {}, {}, {}, {}, {})
    for yr, r in num.items():
        st.n[yr] = float(r["n"])
        st.sy[yr] = float(r["sy"])
        st.sx[yr] = np.array([r[f"sx{i}"] for i in range(K)], dtype=float)
        st.sxy[yr] = np.array([r[f"sxy{i}"] for i in range(K)], dtype=float)
        m = np.zeros((K, K))
        for i in range(K):
            for j in range(i, K):
                m[i, j] = m[j, i] = r[f"sxx{i}_{j}"]
        st.sxx[yr] = m
    for r in per_area:
        st.area[(r["year"], r["country_code"])] = (
            float(r["n"]), np.array([r[f"sx{i}"] for i in range(K)], dtype=float), float(r["sy"]),
        )
    return st


@dataclass
class Gram:
    n: float
    mu: np.ndarray
    scale: np.ndarray
    ybar: float
    g: np.ndarray  # Gram of the centred, scaled features
    c: np.ndarray  # their cross-products with the centred target
    areas: list[str]
    area_n: np.ndarray  # rows per area
    area_x: np.ndarray  # sums of the centred, scaled features per area
    area_y: np.ndarray  # sums of the centred target per area


def gram(st: YearStats, years) -> Gram:
    years = [y for y in years if y in st.n]
    if not years:
        raise ValueError("no training rows")
    n = sum(st.n[y] for y in years)
    sx = sum(st.sx[y] for y in years)
    sxx = sum(st.sxx[y] for y in years)
    sy = sum(st.sy[y] for y in years)
    sxy = sum(st.sxy[y] for y in years)
    acc: dict[str, list] = {}
    for (yr, code), (an, asx, asy) in st.area.items():
        if yr in years and code is not None:
            cur = acc.setdefault(code, [0.0, np.zeros(K), 0.0])
            cur[0] += an
            cur[1] = cur[1] + asx
            cur[2] += asy
    areas = sorted(acc)
    mu = sx / n
    var = np.maximum(np.diag(sxx) / n - mu * mu, 0.0)
    sd = np.sqrt(var)
    # A feature whose training deviation is 0 (up to rounding) is left unscaled.
    scale = np.where(sd > 1e-12 * np.maximum(1.0, np.abs(mu)), sd, 1.0)
    ybar = sy / n
    g = (sxx - n * np.outer(mu, mu)) / np.outer(scale, scale)
    c = (sxy - mu * sy) / scale
    area_n = np.array([acc[k][0] for k in areas])
    area_x = np.array([acc[k][1] for k in areas]).reshape(-1, K)
    area_y = np.array([acc[k][2] for k in areas])
    return Gram(n, mu, scale, ybar, g, c, areas, area_n,
                (area_x - np.outer(area_n, mu)) / scale, area_y - area_n * ybar)


def _soft(x, t: float):
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


def _stationary(gm: Gram, l1: float, l2: float, w_sign: np.ndarray, v_sign: np.ndarray,
                w_on: np.ndarray, v_on: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights at which the chosen coefficients have gradient zero, the others being 0.

    ``w_sign`` and ``v_sign`` give the signs of feature weights and area effects. The area
    effects are eliminated first, which leaves the intercept and the features.
    """
    own = gm.area_n[v_on] + l2
    shared = np.column_stack([gm.area_n, gm.area_x[:, w_on]])[v_on]
    m = np.zeros((shared.shape[1], shared.shape[1]))
    m[0, 0] = gm.n
    m[1:, 1:] = gm.g[np.ix_(w_on, w_on)] + l2 * np.eye(int(w_on.sum()))
    rhs = np.concatenate([[0.0], (gm.c - l1 * w_sign)[w_on]])
    m -= shared.T @ (shared / own[:, None])
    rhs -= shared.T @ ((gm.area_y - l1 * v_sign)[v_on] / own)
    solution = np.linalg.lstsq(m, rhs, rcond=None)[0]
    w = np.zeros(K)
    w[w_on] = solution[1:]
    return float(solution[0]), w


def _area_block(gm: Gram, w: np.ndarray, l1: float, l2: float) -> tuple[float, np.ndarray]:
    """The best intercept and area effects for given feature weights.

    The mean residual rises with the intercept in straight pieces that bend where an area's
    effect becomes or stops being 0; the piece that crosses 0 is found by bisection.
    """
    if not gm.areas:
        return 0.0, np.zeros(0)
    left_over = gm.area_y - gm.area_x @ w

    def effects(b):
        return _soft(left_over - gm.area_n * b, l1) / (gm.area_n + l2)

    def excess(b):
        return gm.n * b + float(gm.area_n @ effects(b))

    bends = np.sort(np.concatenate([(left_over - l1) / gm.area_n, (left_over + l1) / gm.area_n]))
    bends = np.concatenate([[bends[0] - 1.0], bends, [bends[-1] + 1.0]])
    low, high = 0, len(bends) - 1
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if excess(bends[mid]) < 0 else (low, mid)
    below, above = excess(bends[low]), excess(bends[high])
    b = bends[high]
    if above != below:
        b = bends[low] - below * (bends[high] - bends[low]) / (above - below)
    return float(b), effects(b)


def _objective(gm: Gram, b: float, w: np.ndarray, v: np.ndarray, l1: float, l2: float) -> float:
    """Half the squared error plus penalties, less the part no coefficient changes."""
    fit_w = 0.5 * w @ gm.g @ w - gm.c @ w
    fit_v = gm.area_n @ (0.5 * v * v + b * v) + v @ (gm.area_x @ w - gm.area_y)
    penalty = l1 * (np.abs(w).sum() + np.abs(v).sum()) + 0.5 * l2 * (w @ w + v @ v)
    return float(fit_w + fit_v + 0.5 * gm.n * b * b + penalty)


def descend(gm: Gram, l1: float, l2: float, start=None, tol: float = 1e-10,
            max_sweeps: int = 50000) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, feature weights and area effects of a lasso or elastic net.

    Each sweep updates one feature after another, then all area effects with the intercept.
    Between sweeps that leave the signs alone, the exact solution for those signs is tried
    and kept if it is better. Raises if the weights don't settle.
    """
    w = np.zeros(K) if start is None else start.copy()
    diag = np.diag(gm.g)
    b, v = _area_block(gm, w, l1, l2)
    for _ in range(max_sweeps):
        old = w.copy()
        r = gm.c - gm.g @ w - v @ gm.area_x
        for j in np.flatnonzero(diag + l2 > 0.0):
            new = _soft(r[j] + diag[j] * w[j], l1) / (diag[j] + l2)
            r -= gm.g[:, j] * (new - w[j])
            w[j] = new
        b, v = _area_block(gm, w, l1, l2)
        if np.max(np.abs(w - old)) <= tol * max(1.0, float(np.max(np.abs(w)))):
            return b, w, v
        signs = np.sign(w)
        if np.array_equal(signs, np.sign(old)):
            _, exact = _stationary(gm, l1, l2, signs, np.sign(v), w != 0, v != 0)
            exact_b, exact_v = _area_block(gm, exact, l1, l2)
            if _objective(gm, exact_b, exact, exact_v, l1, l2) < _objective(gm, b, w, v, l1, l2):
                b, w, v = exact_b, exact, exact_v
    raise RuntimeError(f"coordinate descent did not settle within {max_sweeps} sweeps")


def solve(gm: Gram, spec: LinearSpec, start=None) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights of the scaled features and area effects."""
    if spec.family == "ridge":
        none, every = np.zeros(len(gm.areas)), np.ones(len(gm.areas), dtype=bool)
        b, w = _stationary(gm, 0.0, spec.alpha, np.zeros(K), none, np.ones(K, dtype=bool), every)
        return b, w, (gm.area_y - gm.area_n * b - gm.area_x @ w) / (gm.area_n + spec.alpha)
    rho = 1.0 if spec.family == "lasso" else float(spec.l1_ratio)
    return descend(gm, gm.n * spec.alpha * rho, gm.n * spec.alpha * (1.0 - rho), start)


def to_model(gm: Gram, spec: LinearSpec, b: float, w: np.ndarray, v: np.ndarray) -> LinearModel:
    weights = w / gm.scale
    intercept = gm.ybar + b - float(np.dot(weights, gm.mu))
    effects = {code: float(val) for code, val in zip(gm.areas, v)}
    return LinearModel(spec, intercept, weights, gm.mu, gm.scale, effects)


def fit(st: YearStats, years, spec: LinearSpec) -> LinearModel:
    gm = gram(st, years)
    return to_model(gm, spec, *solve(gm, spec))


def fit_many(st: YearStats, years, specs) -> dict[LinearSpec, LinearModel]:
    """Fit every spec on the same years; lasso and elastic-net paths warm-start by decreasing alpha."""
    gm = gram(st, years)
    out = {}
    warm: dict[tuple, np.ndarray] = {}
    for spec in sorted(specs, key=lambda s: (s.family, s.l1_ratio or 0.0, -s.alpha)):
        key = (spec.family, spec.l1_ratio)
        b, w, v = solve(gm, spec, warm.get(key))
        warm[key] = w
        out[spec] = to_model(gm, spec, b, w, v)
    return out


def years_before(st: YearStats, month_cut) -> list[int]:
    """Training years strictly before a cut on a January 1st."""
    if (month_cut.month, month_cut.day) != (1, 1):
        raise ValueError("linear statistics are kept by calendar year; cut on January 1st")
    return sorted(y for y in st.n if y < month_cut.year)


def with_predictions(rows: DataFrame, models: dict[str, LinearModel]) -> tuple[DataFrame, dict[str, Column]]:
    """Rows joined to one small table of area effects (an array per area, one slot per model).

    Scoring many candidates this way needs one join with a table of one row
    per training area, instead of a literal lookup per candidate.
    """
    names = list(models)
    areas = sorted(set().union(*[m.area_effects for m in models.values()]))
    data = [(a, [float(models[n].area_effects.get(a, 0.0)) for n in names]) for a in areas]
    table = rows.sparkSession.createDataFrame(data, "country_code string, _effects array<double>")
    joined = rows.join(table, "country_code", "left")
    preds = {
        n: models[n].predict_numeric() + F.coalesce(F.col("_effects")[i], F.lit(0.0)) for i, n in enumerate(names)
    }
    return joined, preds


def mean_errors(rows: DataFrame, models: Mapping[str, Sequence[LinearModel]], parts: Mapping[str, Column]) -> dict[str, list[float | None]]:
    """Mean absolute error of each part's own models on its rows (None without rows), in one pass over all rows."""
    names = list(parts)
    every = [m for n in names for m in models[n]]
    part = np.repeat(np.arange(len(names)), [len(models[n]) for n in names])
    weights, intercepts = np.stack([m.weights for m in every]), np.array([m.intercept for m in every])
    areas = sorted(set().union(*[m.area_effects for m in every]))
    # The last row is for areas that a model has not met.
    effects = np.array([[m.area_effects.get(a, 0.0) for m in every] for a in areas] + [[0.0] * len(every)])
    place = {a: i for i, a in enumerate(areas)}

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(len(every)), np.zeros(len(every), np.int64)
        for b in batches:
            own = np.array([place.get(a, -1) for a in b.column(0).to_pylist()], np.int64)
            numbers = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in b.columns[1 : 2 + K]])
            marks = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns[2 + K :]]).astype(bool)[:, part]
            error = np.abs(numbers[:, :1] - (intercepts + numbers[:, 1:] @ weights.T + effects[own]))
            total += np.where(marks, error, 0.0).sum(axis=0)
            count += marks.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(every)), pa.int32()), pa.array(total), pa.array(count)], names=["model", "total", "count"])

    marked = rows.select("country_code", TARGET, *FEATURES, *[F.coalesce(c, F.lit(False)).alias(f"_part{i}") for i, c in enumerate(parts.values())])
    sums = marked.mapInArrow(added, "model int, total double, count long").groupBy("model").agg(F.sum("total").alias("total"), F.sum("count").alias("rows"))
    found = {r.model: r.total / r.rows for r in sums.collect() if r.rows}
    return {n: [found.get(int(m)) for m in np.flatnonzero(part == i)] for i, n in enumerate(names)}
