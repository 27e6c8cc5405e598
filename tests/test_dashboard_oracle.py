"""Dashboard jobs against their reference SQL."""

import pytest

from booksmith.jobs import dashboard, dashboard_sql
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_category_totals", dashboard.monthly_category_totals, dashboard_sql.MONTHLY_CATEGORY_TOTALS),
    ("subscription_summary", dashboard.subscription_summary, dashboard_sql.SUBSCRIPTION_SUMMARY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
