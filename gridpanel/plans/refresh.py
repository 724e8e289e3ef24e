"""The monthly refresh: load, profile, model, test, export, publish.

Stages run in order and the first failure stops the run; every later stage
is reported as skipped. The test gate runs before any export, so a failing
check never reaches published files. ``python -m gridpanel.plans.refresh
SOURCE_DIR [PUBLISH_ROOT]`` runs it and exits non-zero when a stage fails.
"""

from __future__ import annotations

import logging
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.config import RAW_TABLES
from gridpanel.operators import profiling, quality
from gridpanel.plans.warehouse import DATASET_ORDER, FACT, FORECAST, Warehouse
from gridpanel.sources import exports, sinks

log = logging.getLogger(__name__)

STAGES = ("load", "profile", "model", "test", "export", "publish")

MARTS = ("dim_country", "dim_month", FACT, FORECAST)


def exported_marts(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.stored(name) for name in MARTS}


def export_marts_csv(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the four marts as sorted CSV; one row per mart with rows and columns written."""
    wh = Warehouse.open(spark, source_dir)
    folder = folder or sinks.run_folder(spark, "export")
    rows = exports.export_marts(exported_marts(wh), folder)
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns int")


def run_outputs(wh: Warehouse) -> dict[str, tuple[DataFrame, tuple[str, ...] | None]]:
    """Every output of a run by table name: raw, current, marts and their CSV exports with sort order."""
    out: dict[str, tuple[DataFrame, tuple[str, ...] | None]] = {}
    for d in DATASET_ORDER:
        out[RAW_TABLES[d]] = (wh.raw(d), None)
    for d in DATASET_ORDER:
        out[f"current_{d}"] = (wh.current(d), None)
    for name in MARTS:
        out[name] = (wh.stored(name), None)
    for name in MARTS:
        out[f"export_{name}"] = (wh.stored(name), exports.EXPORT_ORDER[name])
    return out


def publish_run_snapshot(
    spark: SparkSession, source_dir: str, target_root: str | None = None, prefix: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the run's raw, current, mart and export outputs under runs/<run_id> and latest."""
    wh = Warehouse.open(spark, source_dir)
    wh.store_current()
    folder = sinks.run_folder(spark, "export")
    exports.export_marts(exported_marts(wh), folder)
    target = target_root or sinks.run_folder(spark, "publish")
    return exports.publish_snapshot(spark, run_outputs(wh), target, prefix, run_id)


def run_monthly_refresh(spark: SparkSession, source_dir: str, publish_to: str | None = None) -> DataFrame:
    """Run every stage and return (stage_order, stage, status, rows)."""
    wh = Warehouse.open(spark, source_dir)
    report: list[tuple[int, str, str, int | None]] = []
    failed = False

    def stage(i: int, name: str, fn):
        nonlocal failed
        if failed:
            report.append((i, name, "skipped", None))
            return
        try:
            ok, rows = fn()
        except Exception:
            log.exception("stage %s failed", name)
            ok, rows = False, None
        report.append((i, name, "succeeded" if ok else "failed", rows))
        failed = failed or not ok

    def load():
        rows = wh.store_current()
        return all(v > 0 for v in rows.values()), sum(rows.values())

    def profile():
        codes = wh.expected_codes()
        reduce(DataFrame.unionByName, [profiling.table_profile(wh.raw(d), d, codes) for d in DATASET_ORDER]).collect()
        return True, None

    def model():
        for name in MARTS:
            wh.stored(name)
        n = wh.rows_written(FACT)
        return n > 0, n

    def test():
        total = quality.mart_test_suite(wh).agg(F.sum("failures")).first()[0]
        return total == 0, int(total)

    def export():
        rows = exports.export_marts(exported_marts(wh), sinks.run_folder(spark, "export"))
        return True, sum(r[1] for r in rows)

    def publish():
        exports.publish_snapshot(spark, run_outputs(wh), publish_to)
        return True, None

    for i, (name, fn) in enumerate(
        [("load", load), ("profile", profile), ("model", model), ("test", test), ("export", export)], start=1
    ):
        stage(i, name, fn)
    if publish_to is None and not failed:
        report.append((6, "publish", "skipped", None))
    else:
        stage(6, "publish", publish)
    return spark.createDataFrame(report, "stage_order int, stage string, status string, rows bigint")


def monthly_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly refresh without a publish target (publish is skipped)."""
    return run_monthly_refresh(spark, source_dir)


def main(argv: list[str]) -> int:
    spark = SparkSession.builder.appName("gridpanel-monthly-refresh").getOrCreate()
    report = run_monthly_refresh(spark, argv[0], argv[1] if len(argv) > 1 else None)
    report.show(truncate=False)
    return 1 if report.where("status = 'failed'").count() else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
