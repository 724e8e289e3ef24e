"""Profiles of the raw extract tables: load summary, quality profile, code
reconciliation against the registry, monthly coverage and approximate
sketches for very large tables.

Each profile reads a table once: counts, nulls and ranges are one fused
aggregate, and code sets are distinct projections compared with joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from gridpanel.config import RAW_TABLES
from gridpanel.functions import area_code, iso_date
from gridpanel.sources.schemas import RAW_KEYS, RAW_MEASURES

SHORT_NAMES = ("demand", "emissions", "generation", "intensity")


def load_summary(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct stored codes and first and last date string per dataset."""
    parts = []
    for order, name in enumerate(sorted(raws), start=1):
        parts.append(
            raws[name].agg(
                F.lit(order).cast("int").alias("dataset_order"),
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct("entity_code").cast("bigint").alias("countries"),
                F.min("date").alias("first_month"),
                F.max("date").alias("last_month"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _metric_rows(table: str, pairs: list[tuple[str, str | None, str]], row: DataFrame) -> DataFrame:
    stack = ", ".join(
        f"'{metric}', {'CAST(NULL AS STRING)' if col is None else repr(col)}, CAST(`{alias}` AS DOUBLE)"
        for metric, col, alias in pairs
    )
    return row.selectExpr(f"stack({len(pairs)}, {stack}) AS (metric, column_name, value)").select(
        F.lit(table).alias("table_name"), "metric", "column_name", "value"
    )


def table_profile(raw: DataFrame, dataset: str, active_codes: DataFrame) -> DataFrame:
    """Long-format profile of one raw table, values as stored."""
    table = RAW_TABLES[dataset]
    keys = list(RAW_KEYS[dataset])
    required = ["entity"] + keys
    measures = list(RAW_MEASURES[dataset])
    aggs, pairs = [F.count(F.lit(1)).alias("a_rows")], [("rows", None, "a_rows")]
    for c in required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"a_n_{c}"))
        pairs.append(("nulls", c, f"a_n_{c}"))
    for c in measures:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"a_nv_{c}"),
            F.min(c).alias(f"a_min_{c}"),
            F.max(c).alias(f"a_max_{c}"),
        ]
        pairs += [("null_values", c, f"a_nv_{c}"), ("min", c, f"a_min_{c}"), ("max", c, f"a_max_{c}")]
    scalar = _metric_rows(table, pairs, raw.agg(*aggs))

    dup = raw.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("a_dup"))
    dup_rows = _metric_rows(table, [("duplicate_key_groups", None, "a_dup")], dup)

    observed = raw.where(F.col("entity_code").isNotNull()).select(F.col("entity_code").alias("code")).distinct()
    expected = active_codes.select(F.col("area_code").alias("code")).distinct()
    both = observed.withColumn("_obs", F.lit(True)).join(expected.withColumn("_exp", F.lit(True)), "code", "full")
    code_counts = both.agg(
        F.count_if(F.col("_obs").isNotNull()).alias("a_obs"),
        F.count_if(F.col("_obs").isNull()).alias("a_miss"),
        F.count_if(F.col("_exp").isNull()).alias("a_unexp"),
    )
    code_rows = _metric_rows(
        table,
        [("observed_codes", "entity_code", "a_obs"), ("missing_codes", "entity_code", "a_miss"),
         ("unexpected_codes", "entity_code", "a_unexp")],
        code_counts,
    )
    return scalar.unionByName(dup_rows).unionByName(code_rows)


def code_reconciliation(raw: DataFrame, dataset: str, active_codes: DataFrame) -> DataFrame:
    """Cleaned codes of one dataset against the expected codes: observed, missing, unexpected."""
    seen = raw.select(area_code("entity_code").alias("area_code")).where(F.col("area_code").isNotNull()).distinct()
    expected = active_codes.select("area_code").distinct()
    both = seen.withColumn("_seen", F.lit(True)).join(expected.withColumn("_exp", F.lit(True)), "area_code", "full")
    status = (
        F.when(F.col("_seen").isNotNull() & F.col("_exp").isNotNull(), F.lit("observed"))
        .when(F.col("_exp").isNotNull(), F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    return both.select(F.lit(dataset).alias("dataset"), "area_code", status.alias("status"))


def coverage_gaps(raw: DataFrame, dataset: str) -> DataFrame:
    """First, last and distinct months per cleaned code, and missing months inside the span."""
    keyed = raw.where(F.col("entity_code").isNotNull() & F.col("date").isNotNull()).select(
        area_code("entity_code").alias("country_code"), iso_date("date").alias("month")
    )
    g = keyed.groupBy("country_code").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("bigint").alias("distinct_months"),
    )
    span = (
        (F.year("last_month") * 12 + F.month("last_month")) - (F.year("first_month") * 12 + F.month("first_month")) + 1
    )
    return g.select(
        F.lit(dataset).alias("dataset"), "country_code", "first_month", "last_month", "distinct_months",
        (span - F.col("distinct_months")).cast("bigint").alias("missing_months"),
    )


# Sketches ---------------------------------------------------------------------
# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation requested from the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_profile(raw: DataFrame, dataset: str) -> DataFrame:
    """Exact row count, approximate distinct codes and measure quantiles (one pass)."""
    table = RAW_TABLES[dataset]
    parts = []
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("entity_code", DISTINCT_RSD).cast("bigint").alias("approx_codes"),
    ]
    for m in RAW_MEASURES[dataset]:
        clean = F.when(~F.isnan(F.col(m)), F.col(m))
        aggs.append(F.percentile_approx(clean, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(f"q_{m}"))
    row = raw.agg(*aggs)
    for m in RAW_MEASURES[dataset]:
        q = F.col(f"q_{m}")
        parts.append(
            row.select(
                F.lit(table).alias("table_name"), F.lit(m).alias("measure"), "rows", "approx_codes",
                q.getItem(0).alias("p05"), q.getItem(1).alias("p50"), q.getItem(2).alias("p95"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def intensity_quantiles_by_month(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("carbon_intensity_gco2_per_kwh").isNotNull())
    q = F.percentile_approx("carbon_intensity_gco2_per_kwh", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("areas"), q.alias("_q")).select(
        "month", "areas", F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p90")
    )
