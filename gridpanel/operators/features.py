"""Leakage-free forecasting features and chronological splits.

All features of a target month come from earlier rows of the same area:
lags and a lagged mean over ``Window.partitionBy(country_code)``, which
share one shuffle and one sort. Offsets count rows, not months, and cross
calendar gaps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from gridpanel.config import DEFAULTS, PanelConfig

TARGET = "carbon_intensity_gco2_per_kwh"

FEATURES = (
    "carbon_intensity_lag_1", "carbon_intensity_lag_12", "carbon_intensity_rolling_3", "renewable_share_lag_1",
    "nuclear_share_lag_1", "demand_lag_1", "import_dependence_lag_1", "target_month_sin", "target_month_cos",
)

SPLITS = ("train", "validation", "test")


def _with_features(fact: DataFrame, *others: str) -> DataFrame:
    w = Window.partitionBy("country_code").orderBy("month")
    y = F.col(TARGET)
    prev3 = w.rowsBetween(-3, -1)
    angle = F.lit(2.0 * math.pi) * F.month("month") / F.lit(12.0)
    return fact.select(
        "country_name", "country_code", "month", *others, y.alias(TARGET),
        F.lag(y, 1).over(w).alias("carbon_intensity_lag_1"),
        F.lag(y, 12).over(w).alias("carbon_intensity_lag_12"),
        F.when(F.count(y).over(prev3) == 3, F.avg(y).over(prev3)).alias("carbon_intensity_rolling_3"),
        F.lag("renewable_share_pct", 1).over(w).alias("renewable_share_lag_1"),
        F.lag("nuclear_share_pct", 1).over(w).alias("nuclear_share_lag_1"),
        F.lag("demand_twh", 1).over(w).alias("demand_lag_1"),
        F.lag("net_import_dependence_pct", 1).over(w).alias("import_dependence_lag_1"),
        F.sin(angle).alias("target_month_sin"),
        F.cos(angle).alias("target_month_cos"),
    )


def model_frame(fact: DataFrame) -> DataFrame:
    """Target and features of every month for which all are known."""
    return _with_features(fact).dropna(subset=[TARGET, *FEATURES])


def next_month_frame(fact: DataFrame) -> DataFrame:
    """Features of each area's next, not yet reported month, where all are known."""
    coming = fact.groupBy("country_code").agg(F.add_months(F.max("month"), 1).alias("month"), F.lit(True).alias("coming"))
    rows = fact.withColumn("coming", F.lit(False)).unionByName(coming, allowMissingColumns=True)
    return _with_features(rows, "coming").where("coming").dropna(subset=FEATURES).drop("coming", TARGET)


def split_label(month: F.Column, cfg: PanelConfig = DEFAULTS) -> F.Column:
    return (
        F.when(month < F.lit(cfg.validation_from), F.lit("train"))
        .when(month < F.lit(cfg.final_test_from), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def with_split(frame: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    return frame.withColumn("split", split_label(F.col("month"), cfg))


def split_summary(frame: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    order = F.when(F.col("split") == "train", 1).when(F.col("split") == "validation", 2).otherwise(3)
    g = with_split(frame, cfg).groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("country_code").cast("bigint").alias("areas"),
    ).withColumn("split_order", order.cast("int"))
    # At most three rows: ordering them needs no partitioning.
    w = Window.orderBy("split_order")
    return g.select(
        "split_order", "split", "rows", "first_month", "last_month", "areas",
        (F.col("first_month") > F.lag("last_month").over(w)).alias("ordered_after_previous"),
    )


BASELINES = {
    "persistence": "carbon_intensity_lag_1",
    "seasonal_naive": "carbon_intensity_lag_12",
    "three_month_mean": "carbon_intensity_rolling_3",
}


def naive_forecasts(frame: DataFrame, cfg: PanelConfig = DEFAULTS) -> DataFrame:
    stack = ", ".join(f"'{m}', {c}" for m, c in BASELINES.items())
    return with_split(frame, cfg).selectExpr(
        "country_code", "month", "split", f"stack({len(BASELINES)}, {stack}) AS (method, predicted)",
        f"{TARGET} AS actual",
    ).select("country_code", "month", "split", "method", "actual", "predicted")


def fold_summary(train: DataFrame, years) -> DataFrame:
    """For each fold year: training rows before it and that year's validation rows."""
    y = F.col("fold_year")
    exploded = train.select("month", F.explode(F.array(*[F.lit(int(v)) for v in years])).alias("fold_year"))
    role = F.when(F.col("month") < F.make_date(y, F.lit(1), F.lit(1)), F.lit("train")).when(
        F.year("month") == y, F.lit("validation")
    )
    tagged = exploded.withColumn("role", role).where(F.col("role").isNotNull())
    g = tagged.groupBy("fold_year").agg(
        F.count_if(F.col("role") == "train").cast("bigint").alias("train_rows"),
        F.min(F.when(F.col("role") == "train", F.col("month"))).alias("train_first_month"),
        F.max(F.when(F.col("role") == "train", F.col("month"))).alias("train_last_month"),
        F.count_if(F.col("role") == "validation").cast("bigint").alias("validation_rows"),
        F.min(F.when(F.col("role") == "validation", F.col("month"))).alias("validation_first_month"),
        F.max(F.when(F.col("role") == "validation", F.col("month"))).alias("validation_last_month"),
    )
    years_df = train.sparkSession.createDataFrame([(int(v),) for v in years], "fold_year int")
    out = years_df.join(g, "fold_year", "left").fillna(0, subset=["train_rows", "validation_rows"])
    return out.select(
        F.col("fold_year").cast("int"), "train_rows", "train_first_month", "train_last_month", "validation_rows",
        "validation_first_month", "validation_last_month",
    )
