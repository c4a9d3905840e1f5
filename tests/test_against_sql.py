"""Each query with SQL beside it returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from grantscope import jobs
from grantscope.plans.insight_sql import INSIGHT_ORACLES
from grantscope.plans.oracle_sql import ORACLES as DONATION_ORACLES
from grantscope.plans.reconciliation_sql import RECONCILIATION_ORACLES
from tests.compare import assert_same, duck

ORACLES = DONATION_ORACLES | RECONCILIATION_ORACLES | INSIGHT_ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["tables_sf001", "tables_odd"])
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), ORACLES[name], df.columns)
