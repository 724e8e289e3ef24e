"""Fixed-effects least squares on the area-by-month panel, with classical and
Driscoll-Kraay inference, diagnostics and a temporal holdout.

Design: an intercept, numeric regressors, a monthly trend, calendar-month
indicators (January is the base) and one indicator per area except the
smallest code. The area block of X'X is diagonal, so the model is solved
through the Schur complement S = B - C D^-1 C' of the p non-area terms
(Frisch-Waugh-Lovell) and the area effects are back-substituted. Spark
computes every sum (one global aggregate, one per-area aggregate, one per
period); the driver only handles p x p and p x areas arrays. Robust
variances follow Driscoll and Kraay (1998) with Bartlett weights: for the
non-area terms from per-period sums of within-area-demeaned x times the
residual, for the area terms from a sparse lag self-join of per-area
period sums, never a dense area-by-period grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridpanel.functions.dates import time_index
from gridpanel.functions.distributions import (
    Z_975,
    f_upper_p,
    normal_two_sided_p,
    t_quantile,
    t_two_sided_p,
)

MONTH_TERMS = [f"calendar_month_{m}" for m in range(2, 13)]


def design(df: DataFrame, response: str, numeric: list[str], base_year: int) -> tuple[DataFrame, list[str]]:
    """Rows of (country_code, month, y, x0..x{p-1}) and the names of the p non-area terms."""
    terms = ["Intercept", *numeric, "time_index", *MONTH_TERMS]
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in numeric] + [time_index("month", base_year)]
    xs += [(F.month("month") == m).cast("double") for m in range(2, 13)]
    out = df.select("country_code", "month", F.col(response).cast("double").alias("y"),
                    *[x.alias(f"x{i}") for i, x in enumerate(xs)])
    return out, terms


@dataclass
class FixedEffectsFit:
    terms: list[str]
    base_area: str
    areas: list[str]  # areas with an indicator, in code order
    beta: np.ndarray  # non-area coefficients
    effects: np.ndarray  # area coefficients, aligned with ``areas``
    s_inv: np.ndarray
    v: np.ndarray  # per-area mean of the non-area regressors (areas x p)
    n_area: np.ndarray
    n: int
    ybar: float
    syy: float

    @property
    def k(self) -> int:
        return len(self.terms) + len(self.areas)

    def all_terms(self) -> list[str]:
        return self.terms + [f"area_{a}" for a in self.areas]

    def area_table(self, spark: SparkSession) -> DataFrame:
        """(country_code, _effect, _v0.._v{p-1}) for every area with an indicator."""
        p = len(self.terms)
        rows = [(a, float(e), *[float(x) for x in self.v[i]]) for i, (a, e) in enumerate(zip(self.areas, self.effects))]
        schema = "country_code string, _effect double, " + ", ".join(f"_v{i} double" for i in range(p))
        return spark.createDataFrame(rows, schema)

    def with_residuals(self, rows: DataFrame) -> DataFrame:
        """Rows with ``fitted`` and ``e``; areas without an indicator (the base) have effect and v = 0."""
        p = len(self.terms)
        joined = rows.join(self.area_table(rows.sparkSession), "country_code", "left")
        fitted = F.coalesce(F.col("_effect"), F.lit(0.0))
        for i in range(p):
            fitted = fitted + F.lit(float(self.beta[i])) * F.col(f"x{i}")
        out = joined.withColumn("fitted", fitted).withColumn("e", F.col("y") - F.col("fitted"))
        for i in range(p):
            out = out.withColumn(f"_v{i}", F.coalesce(F.col(f"_v{i}"), F.lit(0.0)))
        return out


def fit_fixed_effects(rows: DataFrame, terms: list[str]) -> FixedEffectsFit:
    p = len(terms)
    x = [F.col(f"x{i}") for i in range(p)]
    y = F.col("y")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    g = rows.agg(*aggs).first()
    n = int(g["n"])
    if n == 0:
        raise ValueError("empty regression sample")
    b = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            b[i, j] = b[j, i] = g[f"xx{i}_{j}"]
    b_n = np.array([g[f"xy{i}"] for i in range(p)], dtype=float)
    per_area = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), *[F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    ).collect()
    per_area.sort(key=lambda r: r["country_code"].encode("utf-8"))
    base = per_area[0]["country_code"]
    rest = per_area[1:]
    areas = [r["country_code"] for r in rest]
    n_a = np.array([float(r["n"]) for r in rest])
    c = np.array([[r[f"sx{i}"] for i in range(p)] for r in rest], dtype=float).reshape(len(rest), p)
    b_a = np.array([float(r["sy"]) for r in rest])
    v = c / n_a[:, None] if len(rest) else np.zeros((0, p))
    s = b - c.T @ v
    eig = np.linalg.eigvalsh(s)
    if n <= p + len(areas) or eig.min() <= 1e-10 * max(eig.max(), 1.0):
        raise ValueError("rank-deficient design: a regressor is constant or collinear within the sample")
    s_inv = np.linalg.inv(s)
    beta = s_inv @ (b_n - c.T @ (b_a / n_a)) if len(rest) else s_inv @ b_n
    effects = (b_a - c @ beta) / n_a if len(rest) else np.zeros(0)
    return FixedEffectsFit(terms, base, areas, beta, effects, s_inv, v, n_a, n, float(g["sy"]) / n, float(g["syy"]))


def _coefficients(fit: FixedEffectsFit, se: np.ndarray, robust: bool, df_resid: int):
    est = np.concatenate([fit.beta, fit.effects])
    out = []
    tq = Z_975 if robust else t_quantile(0.975, df_resid)
    for term, b, s in zip(fit.all_terms(), est, se):
        stat = b / s if s > 0 else float("nan")
        pv = normal_two_sided_p(stat) if robust else t_two_sided_p(stat, df_resid)
        out.append((term, float(b), float(s), float(stat), float(pv), float(b - tq * s), float(b + tq * s)))
    return out


def classical_table(spark: SparkSession, fit: FixedEffectsFit, sse: float) -> DataFrame:
    df_resid = fit.n - fit.k
    s2 = sse / df_resid
    se_n = np.sqrt(s2 * np.diag(fit.s_inv))
    se_a = np.sqrt(s2 * (1.0 / fit.n_area + np.einsum("ij,jk,ik->i", fit.v, fit.s_inv, fit.v))) if len(
        fit.areas) else np.zeros(0)
    rows = _coefficients(fit, np.concatenate([se_n, se_a]), False, df_resid)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, ci_low double, ci_high double")


def sse_of(resid: DataFrame) -> float:
    return float(resid.agg(F.sum(F.col("e") * F.col("e"))).first()[0])


def ols_table(rows: DataFrame, terms: list[str]) -> tuple[FixedEffectsFit, DataFrame, DataFrame]:
    fit = fit_fixed_effects(rows, terms)
    resid = fit.with_residuals(rows)
    return fit, resid, classical_table(rows.sparkSession, fit, sse_of(resid))


def residual_shape(resid: DataFrame) -> tuple[float, float]:
    """Skewness and kurtosis (normal: 3) of the residuals, from population moments."""
    mean = resid.agg(F.avg("e")).first()[0]
    d = F.col("e") - F.lit(mean)
    m2, m3, m4 = resid.agg(*[F.avg(F.pow(d, power)) for power in (2, 3, 4)]).first()
    return m3 / m2 ** 1.5, m4 / m2 ** 2


def diagnostics(fit: FixedEffectsFit, resid: DataFrame) -> DataFrame:
    e = F.col("e")
    m = resid.agg(F.sum(e * e).alias("sse"), F.var_pop("y").alias("var_y")).first()
    skew, kurt = residual_shape(resid)
    # Durbin-Watson over residuals ordered by area then month, across area boundaries.
    w = Window.partitionBy("country_code").orderBy("month")
    within = resid.select(F.pow(e - F.lag(e).over(w), 2).alias("d2")).agg(F.sum("d2")).first()[0] or 0.0
    ends = resid.groupBy("country_code").agg(F.min_by(e, "month").alias("first_e"), F.max_by(e, "month").alias("last_e"))
    # One row per area: ordering these needs no partitioning.
    wb = Window.orderBy("country_code")
    across = ends.select(F.pow(F.col("first_e") - F.lag("last_e").over(wb), 2).alias("d2")).agg(
        F.sum("d2")).first()[0] or 0.0
    n, k, sse = fit.n, fit.k, float(m["sse"])
    sst = float(m["var_y"]) * n
    r2 = 1.0 - sse / sst if sst > 0 else None
    f_stat = ((sst - sse) / (k - 1)) / (sse / (n - k)) if sst > 0 and k > 1 else None
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0)
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    stats = [
        ("nobs", float(n)), ("r_squared", r2),
        ("adj_r_squared", None if r2 is None else 1.0 - (1.0 - r2) * (n - 1) / (n - k)),
        ("f_statistic", f_stat), ("f_p_value", None if f_stat is None else f_upper_p(f_stat, k - 1, n - k)),
        ("log_likelihood", ll), ("aic", -2 * ll + 2 * k), ("bic", -2 * ll + k * math.log(n)),
        ("durbin_watson", (within + across) / sse), ("skew", skew), ("kurtosis", kurt),
        ("jarque_bera", jb), ("jarque_bera_p_value", math.exp(-jb / 2.0)),
    ]
    return resid.sparkSession.createDataFrame(stats, "statistic string, value double")


def driscoll_kraay(fit: FixedEffectsFit, resid: DataFrame, lags: int = 12) -> DataFrame:
    spark = resid.sparkSession
    p = len(fit.terms)
    # Periods: the distinct sample months, numbered in order (bounded by the calendar).
    months = resid.select("month").distinct()
    periods = months.select("month", (F.row_number().over(Window.orderBy("month")) - 1).alias("t"))
    r = resid.join(F.broadcast(periods), "month")
    t_count = periods.count()
    e = F.col("e")
    h = r.groupBy("t").agg(*[F.sum((F.col(f"x{i}") - F.col(f"_v{i}")) * e).alias(f"h{i}") for i in range(p)])
    h_mat = np.zeros((t_count, p))
    for row in h.collect():
        h_mat[row["t"]] = [row[f"h{i}"] for i in range(p)]
    g = h_mat @ fit.s_inv.T  # g_N(t) = S^-1 h(t)
    omega = [1.0] + [2.0 * (1.0 - j / (lags + 1.0)) for j in range(1, lags + 1)]
    var_n = np.zeros(p)
    q_bar = np.zeros((p, p))
    for j, wj in enumerate(omega):
        if j >= t_count:
            break
        prod = g[j:].T @ g[: t_count - j]  # sum_t g(t) g(t-j)'
        var_n += wj * np.diag(prod)
        q_bar += wj * (prod + prod.T) / 2.0
    c = (t_count / (t_count - 1.0)) * ((fit.n - 1.0) / (fit.n - fit.k))
    se_n = np.sqrt(c * var_n)

    se_a = np.zeros(0)
    if fit.areas:
        # R(s) = sum_j omega_j (g(s - j) + g(s + j)), one row per period.
        r_mat = np.zeros((t_count, p))
        for j, wj in enumerate(omega):
            if j >= t_count:
                break
            r_mat[j:] += wj * g[: t_count - j]
            r_mat[: t_count - j] += wj * g[j:]
        r_df = spark.createDataFrame([(t, *map(float, r_mat[t])) for t in range(t_count)],
                                     "t int, " + ", ".join(f"r{i} double" for i in range(p)))
        n_df = spark.createDataFrame([(a, float(n)) for a, n in zip(fit.areas, fit.n_area)],
                                     "country_code string, _n double")
        u = r.join(n_df, "country_code").groupBy("country_code", "t").agg((F.sum(e) / F.first("_n")).alias("u"))
        lagged = u.select("country_code", F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("j"),
                          F.col("t").alias("t0"), F.col("u").alias("u0"))
        lagged = lagged.withColumn("t", F.col("t0") + F.col("j"))
        w_arr = F.array(*[F.lit(w) for w in omega])
        auto = lagged.join(u, ["country_code", "t"]).groupBy("country_code").agg(
            F.sum(F.element_at(w_arr, F.col("j") + 1) * F.col("u") * F.col("u0")).alias("a"))
        cross = u.join(F.broadcast(r_df), "t").groupBy("country_code").agg(
            *[F.sum(F.col("u") * F.col(f"r{i}")).alias(f"w{i}") for i in range(p)])
        per = {row["country_code"]: row for row in auto.join(cross, "country_code", "full").collect()}
        vals = []
        for idx, a in enumerate(fit.areas):
            row = per.get(a)
            a_val = (row["a"] or 0.0) if row else 0.0
            w_vec = np.array([(row[f"w{i}"] or 0.0) if row else 0.0 for i in range(p)])
            va = fit.v[idx]
            vals.append(c * (a_val - float(va @ w_vec) + float(va @ q_bar @ va)))
        se_a = np.sqrt(np.maximum(np.array(vals), 0.0))
    rows = _coefficients(fit, np.concatenate([se_n, se_a]), True, fit.n - fit.k)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, ci_low double, ci_high double")
