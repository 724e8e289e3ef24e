"""Recomputed figures against DuckDB reference queries."""

import pytest

from gridpanel.plans import consistency_jobs as cj
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql", [
    ("delivered_share_recheck", cj.DELIVERED_SHARE_RECHECK_SQL),
    ("emissions_intensity_consistency", cj.EMISSIONS_INTENSITY_CONSISTENCY_SQL),
])
def test_matches_reference(spark, sf001, name, sql):
    assert_same(getattr(cj, name)(spark, sf001), sf001, sql)
