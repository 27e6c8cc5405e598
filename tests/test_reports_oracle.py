"""Review jobs against their reference SQL."""

import pytest

from booksmith.jobs import reports, reports_sql
from tests.oracle import assert_same_rows

CASES = [
    ("quarantine_feed_rows", reports.quarantine_feed_rows, reports_sql.QUARANTINE_FEED_ROWS),
    ("quarantine_ledger_rows", reports.quarantine_ledger_rows, reports_sql.QUARANTINE_LEDGER_ROWS),
    ("unknown_account_rows", reports.unknown_account_rows, reports_sql.UNKNOWN_ACCOUNT_ROWS),
    ("unbooked_balances", reports.unbooked_balances, reports_sql.UNBOOKED_BALANCES),
    ("lagging_accounts", reports.lagging_accounts, reports_sql.LAGGING_ACCOUNTS),
    ("attribute_drift", reports.attribute_drift, reports_sql.ATTRIBUTE_DRIFT),
    ("missed_late_rows", reports.missed_late_rows, reports_sql.MISSED_LATE_ROWS),
    ("export_overlap", reports.export_overlap, reports_sql.EXPORT_OVERLAP),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
