"""Quality jobs against DuckDB references, plus the suite on clean and planted faults."""

import pytest
from pyspark.sql import functions as F

from gridpanel.operators import quality
from gridpanel.plans import quality_jobs as qj
from tests.compare import assert_same

CASES = [
    ("energy_fact_rule_violations", qj.ENERGY_FACT_RULE_VIOLATIONS_SQL),
    ("forecast_rule_violations", qj.FORECAST_RULE_VIOLATIONS_SQL),
    ("grain_violations", qj.GRAIN_VIOLATIONS_SQL),
    ("forecast_relationship_check", qj.FORECAST_RELATIONSHIP_CHECK_SQL),
    ("missing_emissions_rows", qj.MISSING_EMISSIONS_ROWS_SQL),
    ("mart_test_suite", qj.MART_TEST_SUITE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_matches_reference(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    assert_same(getattr(qj, name)(spark, source), source, sql)


def test_suite_shape(spark, sf001):
    report = qj.mart_test_suite(spark, sf001).toPandas()
    assert len(report) == len(report[["model", "check", "column_name"]].drop_duplicates())
    counts = report.groupby("check").size().to_dict()
    assert counts["not_null"] == 66
    assert counts["unique"] == 5
    assert counts["relationships"] == 2
    assert counts["grain"] == 8
    assert counts["rules"] == 2
    assert (report["passed"] == (report["failures"] == 0)).all()


def test_rules_three_valued(spark):
    # Made-up fact rows for the test.
    rows = [
        ("A", 8.0, 100.0, 60.0, 30.0, 10.0, 1.0),   # clean
        ("B", -1.0, 100.0, 60.0, 30.0, 10.0, 1.0),  # demand <= 0
        ("C", None, None, None, None, None, None),  # all unknown: never a violation
        ("D", 8.0, 100.0, 60.0, 20.0, 10.0, 1.0),   # shares sum to 90
        ("E", 8.0, 100.0, 60.0, 30.0, 10.0, -0.5),  # negative emissions
    ]
    df = spark.createDataFrame(
        rows,
        "country_code string, demand_twh double, carbon_intensity_gco2_per_kwh double, renewable_share_pct double, "
        "fossil_share_pct double, nuclear_share_pct double, total_emissions_mtco2 double",
    ).withColumn("month", F.to_date(F.lit("2024-01-01")))
    bad = sorted(r.country_code for r in quality.energy_fact_rule_violations(df).collect())
    assert bad == ["B", "D", "E"]
