"""Current records, rollups and marts against their DuckDB reference queries."""

import pytest
from pyspark.sql import functions as F

from gridpanel.config import DEFAULTS
from gridpanel.operators.current import current_records, late_revisions
from gridpanel.plans import model_jobs as mj
from gridpanel.plans.warehouse import Warehouse, read_mart
from tests.compare import assert_same

CASES = [
    ("current_generation_records", mj.CURRENT_GENERATION_RECORDS_SQL),
    ("current_demand_records", mj.CURRENT_DEMAND_RECORDS_SQL),
    ("current_emissions_records", mj.CURRENT_EMISSIONS_RECORDS_SQL),
    ("current_intensity_records", mj.CURRENT_INTENSITY_RECORDS_SQL),
    ("generation_monthly_rollup", mj.GENERATION_MONTHLY_ROLLUP_SQL),
    ("emissions_monthly_rollup", mj.EMISSIONS_MONTHLY_ROLLUP_SQL),
    ("country_monthly_energy_fact", mj.COUNTRY_MONTHLY_ENERGY_FACT_SQL),
    ("dim_country", mj.DIM_COUNTRY_SQL),
    ("dim_month", mj.DIM_MONTH_SQL),
    ("persistence_forecast_fact", mj.PERSISTENCE_FORECAST_FACT_SQL),
    ("scoped_generation_extract", mj.SCOPED_GENERATION_EXTRACT_SQL),
    ("late_revision_summary", mj.LATE_REVISION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_model_matches_reference(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    df = getattr(mj, name)(spark, source)
    assert_same(df, source, sql)


def test_single_category_share_is_exactly_100(spark):
    from gridpanel.operators import rollups

    # Made-up rows: an all-fossil area-month whose values add up differently in different orders.
    rows = [("X", "XX", "2024-01-01", "Coal", 0.1), ("X", "XX", "2024-01-01", "Gas", 0.2),
            ("X", "XX", "2024-01-01", "Other fossil", 0.7), ("X", "XX", "2024-01-01", "Wind", 0.0),
            ("Y", "YY", "2024-01-01", "Wind", None), ("Y", "YY", "2024-01-01", "Coal", None)]
    df = spark.createDataFrame(rows, "country_name string, country_code string, month string, energy_source string, "
                                     "generation_twh double")
    out = {r.country_code: r for r in rollups.generation_monthly(df).collect()}
    assert out["XX"].domestic_generation_twh == out["XX"].fossil_generation_twh
    # Every domestic row NULL: domestic generation is NULL, the category sums are 0.
    assert out["YY"].domestic_generation_twh is None and out["YY"].renewable_generation_twh == 0.0


def test_stored_table_has_a_fixed_place(spark, tmp_path):
    source = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_mart(spark, source, "dim_month")
    for rows in (3, 2):
        Warehouse(spark, source, DEFAULTS, "").store("dim_month", spark.range(rows))
        assert read_mart(spark, source, "dim_month").count() == rows


def test_late_revisions_move_each_row_once(spark, capsys):
    rows = [(" Spain", "esp", "2024-01", "Wind", v, t) for v, t in ((0.0, 1), (-0.0, 2), (None, 3), (4.0, 3))] + [("Spain", "ESP", "2024-02", "Wind", 1.0, 1)]
    raw = spark.createDataFrame(rows, "entity string, entity_code string, date string, series string, generation_twh double, at long").selectExpr(
        "*", "timestamp_seconds(at) AS extracted_at", "false AS is_aggregate_entity", "false AS is_aggregate_series", "1D AS share_of_generation_pct")
    found = late_revisions(raw.withColumn("date", F.concat("date", F.lit("-01"))))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
    assert [(r.extracts, r.distinct_values, r.first_value, r.latest_value, r.revised) for r in found.collect()] == [(3, 2, 0.0, 4.0, True)]


def test_merge_sorts_records_only_after_their_shuffle(spark, sf001, capsys):
    for dataset in ("generation", "demand"):
        current_records(Warehouse.open(spark, sf001).raw(dataset), dataset).explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and max(plan.rindex("Sort ["), plan.rindex("Aggregate(")) < plan.index("Exchange")
