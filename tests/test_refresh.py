"""Export, publication and the monthly refresh gate."""

import csv
import glob
import os
import tempfile

import pytest

from gridpanel.plans import refresh
from gridpanel.plans.reference_sql import with_layers
from gridpanel.sources import exports
from tests.compare import duckdb_frame


def _read_csv_folder(folder):
    rows = []
    header = None
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            r = list(csv.reader(fh))
            if not r:
                continue
            header = r[0]
            rows += r[1:]
    return header, rows


def test_export_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = {r.table_name: r for r in refresh.export_marts_csv(spark, sf001, folder).collect()}
    fact = duckdb_frame(sf001, with_layers("SELECT * FROM fact"))
    assert out["fct_country_monthly_energy"].rows == len(fact)
    assert out["fct_country_monthly_energy"].columns == 20
    header, rows = _read_csv_folder(os.path.join(folder, "fct_country_monthly_energy"))
    assert header == list(fact.columns)
    assert len(rows) == len(fact)
    keys = [(r[2], r[1]) for r in rows]
    assert keys == sorted(keys)  # month, then country_code
    got = sorted(float(r[3]) for r in rows if r[3] != "")
    want = sorted(fact["demand_twh"].dropna().tolist())
    assert got == want  # doubles read back exactly


def test_empty_mart_fails_before_writing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up dimension rows for the test.
    empty = spark.createDataFrame([], "country_code string, country_name string")
    full = spark.createDataFrame([("A", "x")], "country_code string, country_name string")
    with pytest.raises(RuntimeError):
        exports.export_marts({"dim_country": full, "dim_month": empty}, folder)
    assert os.listdir(folder) == []


def test_publish_snapshot_is_immutable(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,)], "x int")
    m = exports.publish_snapshot(spark, {"t": (df, None)}, target, prefix="/a/b/", run_id="20260101T000000Z")
    paths = sorted(r.path for r in m.collect())
    assert paths == ["a/b/latest/t", "a/b/runs/20260101T000000Z/t"]
    with pytest.raises(Exception):
        exports.publish_snapshot(spark, {"t": (df, None)}, target, prefix="a/b", run_id="20260101T000000Z")
    with pytest.raises(RuntimeError):
        exports.publish_snapshot(spark, {}, target)
    assert exports.clean_prefix("//") == "energy-analytics"


def test_refresh_stops_at_failing_gate(spark, sf001):
    report = {r.stage: r for r in refresh.monthly_refresh_run(spark, sf001).collect()}
    assert [report[s].status for s in ("load", "profile", "model")] == ["succeeded"] * 3
    # The sample panel holds a non-positive demand month, so the rule check fails the gate.
    assert report["test"].status == "failed" and report["test"].rows > 0
    assert report["export"].status == "skipped" and report["publish"].status == "skipped"


def test_published_exports_keep_quotes_commas_and_white_space(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up names for the test.
    names = ['Say "hi", ok', "\tTab\t", " space ", "a,b"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "country_code string, country_name string")
    exports.publish_snapshot(spark, {"names": (df, ("country_code",))}, target, run_id="r")
    for folder in ("runs/r", "latest"):
        header, rows = _read_csv_folder(f"{target}/energy-analytics/{folder}/names")
        assert (header, rows) == (["country_code", "country_name"], [[str(i), n] for i, n in enumerate(names)])


def _clean_source(spark, folder):
    """Raw tables of two made-up areas over four months that keep every rule of the test suite."""
    area = "stack(2, 'Alpha', 'AAAAA', 'Beta', 'BBBBB') AS (entity, entity_code)"
    months = spark.range(1, 5).selectExpr("id AS m", area).selectExpr(
        "m", "entity", "entity_code", "false AS is_aggregate_entity", "format_string('2024-%02d-01', m) AS date",
        "TIMESTAMP '2025-01-05 00:00:00' AS extracted_at")
    key = ["entity", "entity_code", "is_aggregate_entity", "date"]
    series = "stack(4, 'Wind', 6D, 60D, 'Gas', 3D, 30D, 'Nuclear', 1D, 10D, 'Net imports', -2D, -20D)"
    tables = {
        "raw_electricity_generation": months.selectExpr(
            *key, f"{series} AS (series, generation_twh, share_of_generation_pct)", "extracted_at").selectExpr(
            *key, "series", "false AS is_aggregate_series", "generation_twh", "share_of_generation_pct", "extracted_at"),
        "raw_electricity_demand": months.selectExpr(*key, "7D + m AS demand_twh", "extracted_at"),
        "raw_power_sector_emissions": months.selectExpr(
            *key, "'Gas' AS series", "false AS is_aggregate_series", "1.2D AS emissions_mtco2",
            "100D AS share_of_emissions_pct", "extracted_at"),
        "raw_carbon_intensity": months.selectExpr(*key, "120D + m AS emissions_intensity_gco2_per_kwh", "extracted_at"),
        "area_registry": months.selectExpr(
            "entity_code AS area_code", "entity AS area_name", "'country' AS area_type", "true AS active").distinct(),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_clean_panel_is_published(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, target = f"{scratch}/source", f"{scratch}/published"
    _clean_source(spark, source)
    report = refresh.run_monthly_refresh(spark, source, target).orderBy("stage_order").collect()
    assert [(r.stage, r.status) for r in report] == [(stage, "succeeded") for stage in refresh.STAGES]
    assert {r.stage: r.rows for r in report}["test"] == 0
    (run,) = glob.glob(f"{target}/energy-analytics/runs/*")
    for folder in (run, f"{target}/energy-analytics/latest"):
        fact = spark.read.parquet(f"{folder}/fct_country_monthly_energy")
        assert sorted((r.country_code, r.month.month, r.demand_twh) for r in fact.collect()) == [
            (code, m, 7.0 + m) for code in ("AAAAA", "BBBBB") for m in range(1, 5)]
        header, rows = _read_csv_folder(f"{folder}/export_fct_country_monthly_energy")
        assert header == fact.columns and len(rows) == 8
        assert spark.read.parquet(f"{folder}/raw_electricity_generation").count() == 32
    # Without a place to publish to, the run ends after the export.
    last = refresh.monthly_refresh_run(spark, source).where("stage_order >= 5").orderBy("stage_order").collect()
    assert [(r.stage, r.status) for r in last] == [("export", "succeeded"), ("publish", "skipped")]
