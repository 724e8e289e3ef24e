"""Sorted CSV export of the marts and publication of a run snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

# Sort order of each exported mart.
EXPORT_ORDER = {
    "dim_country": ("country_code", "country_name"),
    "dim_month": ("month_start",),
    "fct_country_monthly_energy": ("month", "country_code"),
    "fct_carbon_intensity_forecast": ("month", "country_code"),
}

DEFAULT_PREFIX = "energy-analytics"


# White space at the ends of a text is part of it.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, order_by, single_file: bool = False, mode: str = "overwrite") -> int:
    """Write ``df`` sorted as CSV with a header; returns data lines written.

    Quotes inside quoted fields are doubled, dates are ISO, NULL is an
    empty field. The output is a folder of parts in sort order (range
    partitioned, so the sort runs in parallel); ``single_file`` writes one
    part instead, for small marts only.
    """
    obs = Observation()
    sorted_df = df.orderBy(*order_by)
    if single_file:
        sorted_df = sorted_df.coalesce(1)
    writer = sorted_df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    writer.options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def export_marts(marts: dict[str, DataFrame], folder: str) -> list[tuple[str, int, int]]:
    """Export every mart; fails before writing anything if one is empty."""
    empty = [name for name, df in marts.items() if df.isEmpty()]
    if empty:
        raise RuntimeError(f"refusing to export empty marts: {', '.join(sorted(empty))}")
    out = []
    for name, df in marts.items():
        rows = write_csv(df, f"{folder}/{name}", EXPORT_ORDER[name])
        out.append((name, rows, len(df.columns)))
    return out


def clean_prefix(prefix: str | None) -> str:
    p = (prefix or "").strip("/")
    return p or DEFAULT_PREFIX


def default_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def publish_snapshot(
    spark: SparkSession,
    outputs: dict[str, tuple[DataFrame, tuple[str, ...] | None]],
    target_root: str,
    prefix: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write every output under ``<prefix>/runs/<run_id>/`` and ``<prefix>/latest/``.

    ``outputs`` maps table names to (DataFrame, sort order); those with a sort order are
    written as sorted CSV, the others as Parquet. The run folder is immutable: if any
    of its table paths exists, the job fails before it writes anything. All run tables
    are written before latest is replaced. Returns the manifest, whose paths start at
    the prefix below ``target_root``.
    """
    if not outputs:
        raise RuntimeError("nothing to publish")
    root, base = target_root.rstrip("/"), clean_prefix(prefix)
    run = run_id or default_run_id()
    taken = [name for name in outputs if path_exists(spark, f"{root}/{base}/runs/{run}/{name}")]
    if taken:
        raise RuntimeError(f"run {run} already holds: {', '.join(sorted(taken))}")
    manifest = []
    for location, folder, mode in (("run", f"{base}/runs/{run}", "errorifexists"), ("latest", f"{base}/latest", "overwrite")):
        for name, (df, order) in outputs.items():
            path = f"{folder}/{name}"
            if order:
                rows = write_csv(df, f"{root}/{path}", order, mode=mode)
            else:
                obs = Observation()
                df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(f"{root}/{path}")
                rows = int(obs.get["rows"])
            manifest.append((name, location, path, rows))
    return spark.createDataFrame(manifest, "table_name string, location string, path string, rows bigint")
