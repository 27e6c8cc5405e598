"""Comparisons of whole ledgers shuffle each transaction once."""

from booksmith.operators import quality

BOOKED = "txn_date string, account string, item string, signed_amount int"


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_changes_are_counted_in_one_shuffle(spark):
    same, gone, new, undated = ("2024-01-01", "a", "x", 1), ("2024-01-02", "a", "x", 1), ("2024-01-03", "a", "x", 1), (None, "a", "x", None)
    before = spark.createDataFrame([same, same, gone, undated, undated], BOOKED)
    after = spark.createDataFrame([same, same, new, undated], BOOKED)
    changes = quality.ledger_changes(before, after)
    assert _shuffles(changes) == 1
    assert {tuple(r) for r in changes.collect()} == {(*gone, 1, 0, "removed"), (*new, 0, 1, "added"), (*undated, 2, 1, "resized")}


def test_spellings_are_counted_in_one_shuffle(spark):
    booked = spark.createDataFrame([("2024-01-01", "a", "x", 1), ("2024-01-01", "a", "X ", 1), ("2024-01-01", "a", "y", 1)], BOOKED)
    found = quality.respelled_duplicates(booked)
    assert _shuffles(found) == 1
    assert [tuple(r) for r in found.collect()] == [("2024-01-01", "a", 1, "x", 2, 2)]
