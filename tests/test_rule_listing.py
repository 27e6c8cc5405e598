"""The numbered listing of category rules."""

import os

from booksmith.jobs import ledger


def test_rules_are_numbered_without_gaps_by_votes(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    listed = ledger.rules_by_votes(spark, tables_dir).orderBy("position").collect()
    assert [r["position"] for r in listed] == list(range(1, len(listed) + 1))
    votes = [r["votes"] for r in listed]
    assert votes == sorted(votes, reverse=True) and len(set(votes)) > 1
    learned = ledger.learn_category_rules(spark, tables_dir).collect()
    assert sorted(tuple(r)[1:] for r in listed) == sorted(map(tuple, learned))
