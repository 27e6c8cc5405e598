"""Transactions booked under several spellings of one item."""

from booksmith.operators import quality


def test_only_case_and_spacing_are_folded(spark):
    rows = [("a", 1, "Café  One "), ("a", 1, "CAFÉ ONE"), ("a", 1, "CAFÉ ONE"), ("a", 1, "Cafe One"), ("b", None, "x"), ("b", None, "X"), ("c", 2, "y"), ("c", 2, "y")]
    booked = spark.createDataFrame([("2024-01-01", *r) for r in rows], "txn_date string, account string, signed_amount int, item string")
    found = {tuple(r)[1:] for r in quality.respelled_duplicates(booked).collect()}
    assert found == {("a", 1, "café one", 2, 3), ("b", None, "x", 2, 2)}
