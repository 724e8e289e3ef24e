"""Profiling and analysis jobs against DuckDB references; sketches against exact ranks."""

import bisect

import pytest
from gridpanel.plans import profile_jobs as pj
from tests.compare import duckdb_frame


def _within_rank(values, q, got, tol_frac):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    target = q * n
    tol = max(1.0, tol_frac * n)
    return lo - tol <= target <= hi + tol


def test_approx_raw_profile_bounds(spark, sf001):
    out = pj.approx_raw_profile(spark, sf001).toPandas()
    tables = {
        "raw_electricity_generation": ["generation_twh", "share_of_generation_pct"],
        "raw_electricity_demand": ["demand_twh"],
        "raw_power_sector_emissions": ["emissions_mtco2", "share_of_emissions_pct"],
        "raw_carbon_intensity": ["emissions_intensity_gco2_per_kwh"],
    }
    assert len(out) == 6
    for t, measures in tables.items():
        raw = duckdb_frame(sf001, f"SELECT * FROM {t}")
        codes = raw["entity_code"].dropna().nunique()
        for m in measures:
            r = out[(out.table_name == t) & (out.measure == m)].iloc[0]
            assert r["rows"] == len(raw)
            assert abs(r["approx_codes"] - codes) <= 0.05 * codes
            vals = raw[m].dropna().tolist()
            for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
                assert _within_rank(vals, q, r[col], 0.01), (t, m, col)
