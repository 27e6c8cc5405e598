"""Ledger jobs against their reference SQL, on the small tables and the odd tables."""

import pytest

from booksmith.jobs import ledger, ledger_sql
from tests.oracle import assert_same_rows

CASES = [
    ("load_ledger", ledger.load_ledger, ledger_sql.LOAD_LEDGER),
    ("load_accounts", ledger.load_accounts, ledger_sql.LOAD_ACCOUNTS),
    ("load_balances", ledger.load_balances, ledger_sql.LOAD_BALANCES),
    ("load_feed", ledger.load_feed, ledger_sql.LOAD_FEED),
    ("category_votes", ledger.category_votes, ledger_sql.CATEGORY_VOTES),
    ("learn_category_rules", ledger.learn_category_rules, ledger_sql.LEARN_CATEGORY_RULES),
    ("tied_rule_keys", ledger.tied_rule_keys, ledger_sql.TIED_RULE_KEYS),
    ("keys_without_rule", ledger.keys_without_rule, ledger_sql.KEYS_WITHOUT_RULE),
    ("auto_categorise", ledger.auto_categorise, ledger_sql.AUTO_CATEGORISE),
    ("high_water_mark", ledger.high_water_mark, ledger_sql.HIGH_WATER_MARK),
    ("recent_feed_rows", ledger.recent_feed_rows, ledger_sql.RECENT_FEED_ROWS),
    ("dedup_keep_notes", ledger.dedup_keep_notes, ledger_sql.DEDUP_KEEP_NOTES),
    ("dedup_report", ledger.dedup_report, ledger_sql.DEDUP_REPORT),
    ("account_totals", ledger.account_totals, ledger_sql.ACCOUNT_TOTALS),
    ("backtest_category_rules", ledger.backtest_category_rules, ledger_sql.BACKTEST_CATEGORY_RULES),
    ("reconcile_balances", ledger.reconcile_balances, ledger_sql.RECONCILE_BALANCES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
