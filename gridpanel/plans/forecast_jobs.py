"""Jobs of the one-month-ahead carbon-intensity forecast study.

The model frame is stored once per warehouse; linear models are fitted
from per-year Gram statistics (one Spark pass for every fold and
candidate), and all forests or boosted models of a search side by side.
Searches save their scores and refitted winners, so later jobs and
applications score the same models.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridpanel.operators import features as ft
from gridpanel.operators import boosting, forest, linear, trees
from gridpanel.operators.area_models import fit_areas, predict_areas
from gridpanel.operators.intervals import interval_backtest
from gridpanel.operators.metrics import regression_metrics, score_columns
from gridpanel.operators.ranking import asc, global_rank
from gridpanel.plans.warehouse import Warehouse
from gridpanel.sources import sinks

RIDGE_ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
ENET_ALPHAS = (0.1, 0.5, 1.0, 2.0, 5.0)
ENET_RATIOS = (0.25, 0.5, 0.75)

SWEEP_GRID = (
    [linear.LinearSpec("ridge", a) for a in RIDGE_ALPHAS]
    + [linear.LinearSpec("lasso", a) for a in LASSO_ALPHAS]
    + [linear.LinearSpec("elastic_net", a, r) for a in ENET_ALPHAS for r in ENET_RATIOS]
)
CV_LINEAR_GRID = [s for s in SWEEP_GRID if not (s.family == "ridge" and s.alpha == 1000.0)]
FOREST_GRID = [
    trees.ForestSpec(200, d, leaf, frac)
    for d, leaf, frac in itertools.product((3, 5, 8, None), (2, 5, 10), (0.7, 1.0))
]
BOOSTING_GRID = [
    boosting.BoostingSpec(n, lr, d, leaf)
    for n, lr, d, leaf in itertools.product((100, 200), (0.03, 0.05, 0.10), (2, 3), (5, 10))
]
# Search and grid behind each tree model that comparisons name.
SEARCHED_TREES = {"random_forest": ("forest", FOREST_GRID), "gradient_boosting": ("boosting", BOOSTING_GRID)}


# Frame ---------------------------------------------------------------------
def frame(wh: Warehouse) -> DataFrame:
    return wh.stored_once("forecast_model_frame", lambda: ft.model_frame(wh.stored_fact()))


def split_frame(wh: Warehouse) -> DataFrame:
    return ft.with_split(frame(wh), wh.cfg)


def forecast_model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target, lagged features, lagged rolling mean and cyclical month features, complete rows only."""
    return frame(Warehouse.open(spark, source_dir))


def forecast_split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, bounds and areas of the chronological train, validation and test splits."""
    wh = Warehouse.open(spark, source_dir)
    return ft.split_summary(frame(wh), wh.cfg)


def naive_baseline_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persistence, seasonal-naive and three-month-mean forecasts of every frame row."""
    wh = Warehouse.open(spark, source_dir)
    return ft.naive_forecasts(frame(wh), wh.cfg)


def expanding_fold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding-window folds over the training split, one row per fold year."""
    wh = Warehouse.open(spark, source_dir)
    train = split_frame(wh).where(F.col("split") == "train")
    return ft.fold_summary(train, wh.cfg.fold_years)


# Linear models -----------------------------------------------------------------
def _stats(wh: Warehouse) -> linear.YearStats:
    key = "_linear_year_stats"
    if key not in wh.extras:
        wh.extras[key] = linear.year_stats(split_frame(wh).where(F.col("split") != "test"))
    return wh.extras[key]


def _train_years(wh: Warehouse) -> list[int]:
    return linear.years_before(_stats(wh), wh.cfg.validation_from)


def _scored(wh: Warehouse, model: linear.LinearModel, **others: F.Column) -> DataFrame:
    """Training and validation rows with the model's prediction and other columns."""
    rows = split_frame(wh).where(F.col("split").isin("train", "validation"))
    joined, preds = linear.with_predictions(rows, {"predicted": model})
    return joined.select(
        "country_code", "month", "split", F.col(ft.TARGET).alias("actual"),
        *[expr.alias(name) for name, expr in (preds | others).items()],
    )


def linear_forecast(wh: Warehouse, spec: linear.LinearSpec) -> DataFrame:
    return _scored(wh, linear.fit(_stats(wh), _train_years(wh), spec))


def ridge_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridge (alpha 1) fitted on training rows, predicting training and validation rows."""
    return linear_forecast(Warehouse.open(spark, source_dir), linear.LinearSpec("ridge", 1.0))


def lasso_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasso (alpha 1) fitted on training rows, predicting training and validation rows."""
    return linear_forecast(Warehouse.open(spark, source_dir), linear.LinearSpec("lasso", 1.0))


def elastic_net_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elastic net (alpha 1, ratio 0.5) fitted on training rows, predicting training and validation rows."""
    return linear_forecast(Warehouse.open(spark, source_dir), linear.LinearSpec("elastic_net", 1.0, 0.5))


def _mae_sweep(rows: DataFrame, preds: dict[str, F.Column], role_of=None) -> dict:
    """MAE, RMSE and R² of many prediction columns in one aggregate."""
    aggs = []
    for name, p in preds.items():
        err = F.col("actual") - p
        aggs += [F.avg(F.abs(err)).alias(f"mae|{name}"), F.sqrt(F.avg(err * err)).alias(f"rmse|{name}"),
                 F.sum(err * err).alias(f"sse|{name}")]
    aggs += [(F.var_pop("actual") * F.count(F.lit(1))).alias("sst")]
    r = rows.agg(*aggs).first().asDict()
    out = {}
    for name in preds:
        sst = r["sst"]
        r2 = None if not sst else 1.0 - r[f"sse|{name}"] / sst
        out[name] = (r[f"mae|{name}"], r[f"rmse|{name}"], r2)
    return out


def linear_penalty_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ridge, lasso and elastic-net setting fitted on training rows and scored on validation rows."""
    wh = Warehouse.open(spark, source_dir)
    models = linear.fit_many(_stats(wh), _train_years(wh), SWEEP_GRID)
    rows = split_frame(wh).where(F.col("split") == "validation").withColumnRenamed(ft.TARGET, "actual")
    joined, preds = linear.with_predictions(rows, {s.label: m for s, m in models.items()})
    scores = _mae_sweep(joined, preds)
    data = [(s.family, float(s.alpha), s.l1_ratio, *scores[s.label]) for s in SWEEP_GRID]
    df = spark.createDataFrame(data, "family string, alpha double, l1_ratio double, mae double, rmse double, "
                                     "r_squared double")
    w = Window.orderBy(F.col("mae").asc_nulls_last(), "family", "alpha", F.col("l1_ratio").asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _search_linear(wh: Warehouse, grid) -> tuple[DataFrame, linear.LinearModel]:
    """Ranked fold scores of every linear setting, and the refitted winner."""
    st = _stats(wh)
    train, year = split_frame(wh).where(F.col("split") == "train"), F.year("month")
    models, parts = {}, {}
    for y in wh.cfg.fold_years:
        fitted = linear.fit_many(st, [t for t in st.n if t < y], grid)
        models[f"valid {y}"] = models[f"train {y}"] = [fitted[s] for s in grid]
        parts |= {f"valid {y}": year == y, f"train {y}": year < y}
    errors = linear.mean_errors(train, models, parts)
    cv, tr = ([_mean(e) for e in zip(*(errors[f"{part} {y}"] for y in wh.cfg.fold_years), strict=True)] for part in ("valid", "train"))
    data = [(s.family, float(s.alpha), s.l1_ratio, cv[i], tr[i], i) for i, s in enumerate(grid)]
    df = wh.spark.createDataFrame(
        data, "family string, alpha double, l1_ratio double, mean_cv_mae double, mean_train_mae double, position int")
    w = Window.orderBy(F.col("mean_cv_mae").asc_nulls_last(), "family", "alpha", F.col("l1_ratio").asc_nulls_first())
    df = df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("selected", F.col("rank") == 1)
    df = df.select(*[c for c in df.columns if c != "position"], "position")
    return df, linear.fit(st, _train_years(wh), grid[df.where("selected").first().position])


def linear_grid_search(wh: Warehouse) -> DataFrame:
    return _search(wh, "linear", CV_LINEAR_GRID)


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def linear_grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding-window search over 27 linear settings; the winner is refitted on all training rows."""
    return linear_grid_search(Warehouse.open(spark, source_dir))


def linear_search_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The searched linear model by term, enough to inspect it and to predict with it.

    A prediction is the intercept, plus coefficient * (value - center) / scale of each
    feature, plus the area's coefficient (0 for an area without a row).
    """
    wh = Warehouse.open(spark, source_dir)
    linear_grid_search(wh)
    model = wh.extras["_linear_winner"]
    intercept = float(model.intercept + model.weights @ model.center)
    data = [("intercept", None, intercept, None, None, None, None)]
    for name, weight, center, scale in zip(ft.FEATURES, model.weights, model.center, model.scale, strict=True):
        per_unit = float(weight) if abs(weight) >= 1e-6 else 0.0
        data.append((name, None, float(weight * scale), float(center), float(scale), per_unit, None))
    data += [("area", code, v, None, None, None, intercept + v) for code, v in model.area_effects.items()]
    terms = spark.createDataFrame(data, "term string, country_code string, coefficient double, center double, "
                                        "scale double, per_unit double, area_level double")
    return terms.select(
        "term", "country_code", F.lit(model.spec.family).alias("family"), F.lit(float(model.spec.alpha)).alias("alpha"),
        F.lit(model.spec.l1_ratio).cast("double").alias("l1_ratio"), "coefficient", "center", "scale", "per_unit",
        "area_level",
    )


# Trees -----------------------------------------------------------------------
def _tree_forecast(wh: Warehouse, spec) -> DataFrame:
    rows = split_frame(wh).where(F.col("split").isin("train", "validation"))
    model = trees.fit(spec, rows.where(F.col("split") == "train"))
    out = trees.predict(model, rows)
    return out.select("country_code", "month", "split", F.col(ft.TARGET).alias("actual"), "predicted")


def random_forest_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """200-tree random forest (seed 42) fitted on training rows, predicting training and validation rows."""
    return _tree_forecast(Warehouse.open(spark, source_dir), trees.ForestSpec())


def boosted_trees_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """100-tree gradient boosting (seed 42) fitted on training rows, predicting training and validation rows."""
    return _tree_forecast(Warehouse.open(spark, source_dir), boosting.BoostingSpec())


def _training_rows_id(wh: Warehouse) -> str:
    """What tells training rows apart from others, whatever their order and the files they come from.

    Numbers count to six decimals, as sums differ in their last digits from run to run.
    """
    if "_training_rows_id" not in wh.extras:
        numbers = [F.round(c, 6) + F.lit(0.0) for c in (ft.TARGET, *ft.FEATURES)]
        row = F.xxhash64("country_code", "month", *numbers)
        train = split_frame(wh).where(F.col("split") == "train")
        found = train.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
        wh.extras["_training_rows_id"] = " ".join(map(str, found))
    return wh.extras["_training_rows_id"]


def _search(wh: Warehouse, name: str, grid) -> DataFrame:
    """Scores of a search, whose refitted winner goes to ``wh.extras``.

    Both are saved for these training rows, settings and grid. Later applications load
    them, and search again only when the training rows have changed.
    """
    key = f"_{name}_search"
    if key in wh.extras:
        return wh.extras[key]
    spark = wh.spark
    search = hashlib.sha1(repr((_training_rows_id(wh), wh.cfg, grid)).encode()).hexdigest()[:16]
    place = f"{sinks.output_root(spark)}/gridpanel/searches/{name}-{search}"
    folder = sinks.announced(spark, place)
    if folder is None:
        folder = sinks.run_folder(spark, f"{name}-search")
        scores, winner = {"linear": _search_linear, "forest": _search_forest, "boosting": _search_boosting}[name](wh, grid)
        scores.coalesce(1).write.parquet(f"{folder}/scores")
        if name == "linear":
            winner.save(spark, f"{folder}/winner")
        else:
            trees.save(winner, spark, f"{folder}/winner")
        sinks.announce(spark, place, folder)
    scores = spark.read.parquet(f"{folder}/scores")
    best = grid[scores.where("selected").first().position]
    if name == "linear":
        wh.extras["_linear_winner"] = linear.LinearModel.load(spark, f"{folder}/winner")
    else:
        wh.extras[f"_{name}_winner"] = (best, trees.load(best, spark, f"{folder}/winner"))
    wh.extras[key] = scores.drop("position")
    return wh.extras[key]


def _ranked(scored: list[tuple]) -> tuple[int, list[tuple]]:
    """Position of the best of (setting, validation error, training error), and the tail of each row of the scores."""
    order = sorted(range(len(scored)), key=lambda i: (scored[i][1] is None, scored[i][1] or 0.0, i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return order[0], [(v, t, rank[i], rank[i] == 1, i) for i, (_s, v, t) in enumerate(scored)]


SCORE_COLUMNS = "mean_cv_mae double, mean_train_mae double, rank int, selected boolean, position int"


def _search_boosting(wh: Warehouse, grid) -> tuple[DataFrame, boosting.BoostedTrees]:
    """Ranked fold scores of every boosting setting, and the winner fitted on all training rows.

    The models of all folds and those on all training rows grow together.
    """
    year = F.year("month")
    train = split_frame(wh).where(F.col("split") == "train")
    taught = {str(y): year < y for y in wh.cfg.fold_years} | {"all": F.lit(True)}
    errors, models = boosting.grow_together(train, grid, taught, {str(y): year == y for y in wh.cfg.fold_years})
    folds = {s: [e for y in wh.cfg.fold_years if (e := errors.get((str(y), s))) and e[0] is not None] for s in grid}
    best, tails = _ranked([(s, _mean([v for v, _ in folds[s]]), _mean([t for _, t in folds[s]])) for s in grid])
    data = [(s.trees, float(s.learning_rate), s.max_depth, s.min_leaf, *map(_plain, tail)) for s, tail in zip(grid, tails, strict=True)]
    return wh.spark.createDataFrame(data, f"trees int, learning_rate double, max_depth int, min_leaf int, {SCORE_COLUMNS}"), models["all", grid[best]]


def _plain(x):
    return x.item() if hasattr(x, "item") else x


def _search_forest(wh: Warehouse, grid) -> tuple[DataFrame, forest.Forest]:
    """Ranked fold scores of every forest setting, and the winner refitted on all training rows."""
    year = F.year("month")
    train = split_frame(wh).where(F.col("split") == "train")
    errors = forest.search_errors(train, grid, {str(y): year < y for y in wh.cfg.fold_years}, {str(y): year == y for y in wh.cfg.fold_years})
    folds = {s: [e for y in wh.cfg.fold_years if (e := errors.get((str(y), s))) and e[0] is not None] for s in grid}
    best, tails = _ranked([(s, _mean([v for v, _ in folds[s]]), _mean([t for _, t in folds[s]])) for s in grid])
    data = [(s.max_depth, s.min_leaf, float(s.feature_fraction), *tail) for s, tail in zip(grid, tails, strict=True)]
    scores = wh.spark.createDataFrame(data, f"max_depth int, min_leaf int, feature_fraction double, {SCORE_COLUMNS}")
    return scores, trees.fit(grid[best], train)


def forest_grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding-window search over 24 random-forest settings; the winner is refitted on all training rows."""
    return _search(Warehouse.open(spark, source_dir), "forest", FOREST_GRID)


def boosting_grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expanding-window search over 24 gradient-boosting settings; the winner is refitted on all training rows."""
    return _search(Warehouse.open(spark, source_dir), "boosting", BOOSTING_GRID)


# Comparisons -------------------------------------------------------------------
def _tree_winner(wh: Warehouse, model_name: str) -> tuple:
    """Setting and refitted model that the search of ``model_name`` selected."""
    name, grid = SEARCHED_TREES[model_name]
    _search(wh, name, grid)
    return wh.extras[f"_{name}_winner"]


def _validation_scores(wh: Warehouse, include_trees: bool = True) -> list[tuple[str, str | None, float, float, float]]:
    rows = split_frame(wh).where(F.col("split") == "validation").withColumnRenamed(ft.TARGET, "actual")
    linear_grid_search(wh)
    lin = wh.extras["_linear_winner"]
    joined, preds = linear.with_predictions(rows, {"linear": lin})
    preds |= {"persistence": F.col("carbon_intensity_lag_1"), "seasonal_naive": F.col("carbon_intensity_lag_12"),
              "three_month_mean": F.col("carbon_intensity_rolling_3")}
    s = _mae_sweep(joined, preds)
    out = [(m, None, *s[m]) for m in ("persistence", "seasonal_naive", "three_month_mean")]
    out.append(("linear", lin.spec.label, *s["linear"]))
    if include_trees:
        for model_name in SEARCHED_TREES:
            spec, model = _tree_winner(wh, model_name)
            scored = trees.predict(model, rows.withColumnRenamed("actual", ft.TARGET)).withColumnRenamed(
                ft.TARGET, "actual")
            m = scored.agg(*score_columns("actual", "predicted")).first()
            out.append((model_name, spec.label, m["mae"], m["rmse"], m["r_squared"]))
    return out


def selected_model_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation scores of each search's refitted winner beside persistence."""
    wh = Warehouse.open(spark, source_dir)
    keep = ("persistence", "linear", "random_forest", "gradient_boosting")
    data = [r for r in _validation_scores(wh) if r[0] in keep]
    return spark.createDataFrame(data, "model string, parameters string, mae double, rmse double, r_squared double")


def forecast_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three naive baselines and three searched winners ranked by validation MAE."""
    wh = Warehouse.open(spark, source_dir)
    data = [(m, mae, rmse, r2) for m, _p, mae, rmse, r2 in _validation_scores(wh)]
    df = spark.createDataFrame(data, "model string, mae double, rmse double, r_squared double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mae").asc_nulls_last(), "model")).cast("int"))


def forecast_selection_run(spark: SparkSession, source_dir: str, expected_test_rows: int | None = None) -> DataFrame:
    """Chooses a forecasting method on the validation months and scores it, and no other, once on the final test.

    The searches' kept winners are loaded if the training rows are the same as before.
    With ``expected_test_rows``, a final test of another size fails the job before
    anything is scored.
    """
    wh = Warehouse.open(spark, source_dir)
    test_rows = split_frame(wh).where(F.col("split") == "test").count()
    if expected_test_rows is not None and test_rows != expected_test_rows:
        raise ValueError(f"the final test has {test_rows} rows instead of {expected_test_rows}")
    scores = sorted((mae is None, mae, method) for method, _, mae, *_ in _validation_scores(wh))
    chosen = scores[0][2]
    final = _final_rows(wh, chosen).agg(*score_columns()).first()
    data = [
        (method, mae, rank, method == chosen, *((final["rows"], final["mae"], final["rmse"], final["r_squared"]) if method == chosen else [None] * 4))
        for rank, (_, mae, method) in enumerate(scores, 1)
    ]
    return spark.createDataFrame(data, "method string, validation_mae double, rank int, selected boolean, test_rows bigint, "
                                       "test_mae double, test_rmse double, test_r_squared double")


def forecast_interval_backtest(spark: SparkSession, source_dir: str, level: float = 0.9) -> DataFrame:
    """Interval of each area's persistence forecast from its validation errors, and how many final-test months fall inside."""
    return interval_backtest(Warehouse.open(spark, source_dir).stored_forecast(), level)


def next_month_intensity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's carbon intensity in its next, not yet reported month, by persistence and the searches' kept winners.

    The forecasts are stored as a table of the source.
    """
    wh = Warehouse.open(spark, source_dir)
    linear_grid_search(wh)
    rows = ft.next_month_frame(wh.stored_fact()).withColumnsRenamed({"month": "target_month"})
    width = interval_backtest(wh.stored_forecast()).select("country_code", "half_width")
    rows, preds = linear.with_predictions(rows.join(width, "country_code", "left"), {"linear": wh.extras["_linear_winner"]})
    rows = rows.withColumn("linear", preds["linear"])
    for name in SEARCHED_TREES:
        rows = trees.predict(_tree_winner(wh, name)[1], rows).withColumnRenamed("predicted", name)
    last = F.col("carbon_intensity_lag_1")
    return wh.store("next_month_intensity_forecast", rows.select(
        "country_code", "target_month", last.alias("persistence"), (last - F.col("half_width")).alias("persistence_low"),
        (last + F.col("half_width")).alias("persistence_high"), "linear", *SEARCHED_TREES,
    ))


def overfit_diagnostic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training against validation scores of persistence and the default ridge model."""
    wh = Warehouse.open(spark, source_dir)
    model = linear.fit(_stats(wh), _train_years(wh), linear.LinearSpec("ridge", 1.0))
    scored = _scored(wh, model, persistence=F.col("carbon_intensity_lag_1"))
    long = scored.selectExpr("split", "actual", "stack(2, 'persistence', persistence, 'ridge', predicted) AS (model, predicted)")
    m = regression_metrics(long, by=("model", "split"))
    return m.select("model", "split", "rows", "mae", "rmse", "r_squared")


def area_specific_forecast_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """A ridge model (alpha 1) of each area's own training rows against the pooled one and persistence, on validation.

    Areas without training or validation rows are left out. ``best`` names the lowest error;
    ties go to persistence, then to the pooled model.
    """
    wh = Warehouse.open(spark, source_dir)
    rows = split_frame(wh)
    pooled = linear.fit(_stats(wh), _train_years(wh), linear.LinearSpec("ridge", 1.0))
    scored = predict_areas(fit_areas(rows.where(F.col("split") == "train")), rows.where(F.col("split") == "validation"))
    scored, preds = linear.with_predictions(scored, {"pooled": pooled})
    preds |= {"own": F.col("own"), "persistence": F.col("carbon_intensity_lag_1")}
    errors = [F.avg(F.abs(F.col(ft.TARGET) - preds[m])).alias(f"{m}_mae") for m in ("own", "pooled", "persistence")]
    areas = scored.groupBy("country_code").agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("validation_rows"), *errors)
    lowest = F.least("own_mae", "pooled_mae", "persistence_mae")
    best = F.when(F.col("persistence_mae") == lowest, "persistence").when(F.col("pooled_mae") == lowest, "pooled")
    return areas.withColumn("best", best.otherwise("own"))


def _final_rows(wh: Warehouse, method: str) -> DataFrame:
    """Test rows predicted by a baseline or by the refitted winner of a search."""
    rows = frame(wh).where(F.col("month") >= F.lit(wh.cfg.final_test_from))
    if method in ft.BASELINES:
        rows = rows.withColumn("predicted", F.col(ft.BASELINES[method]))
    elif method == "linear":
        linear_grid_search(wh)
        rows, preds = linear.with_predictions(rows, {method: wh.extras["_linear_winner"]})
        rows = rows.withColumn("predicted", preds[method])
    elif method in SEARCHED_TREES:
        rows = trees.predict(_tree_winner(wh, method)[1], rows)
    else:
        raise ValueError(f"unknown method {method!r}; choose one of {sorted([*ft.BASELINES, 'linear', *SEARCHED_TREES])}")
    return rows.select("country_code", "month", F.col(ft.TARGET).alias("actual"), "predicted")


def final_test_evaluation(spark: SparkSession, source_dir: str, method: str = "persistence") -> DataFrame:
    """The chosen method scored once on the final test split."""
    wh = Warehouse.open(spark, source_dir)
    rows = _final_rows(wh, method)
    return rows.agg(
        F.lit(method).alias("method"), *score_columns()[:1], F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), *score_columns()[1:],
    )


def final_test_by_area(spark: SparkSession, source_dir: str, method: str = "persistence") -> DataFrame:
    """Final test scores of the chosen method per area, ranked by MAE."""
    wh = Warehouse.open(spark, source_dir)
    m = regression_metrics(_final_rows(wh, method), by=("country_code",)).withColumnRenamed("rows", "observations")
    ranked = global_rank(m, [asc("mae"), asc("country_code")])
    return ranked.select("rank", "country_code", "observations", "mean_error", "mae", "rmse", "r_squared")
