"""Dates, times and hot accounts at the edges; outputs that must not be replaced."""

import tempfile

import pytest
from pyspark.sql import functions as F

from booksmith.functions.dates import parse_date
from booksmith.jobs import ledger
from booksmith.operators import  quality
from booksmith.schemas import ACCOUNTS_HEADERS, BALANCES_HEADERS, FEED_HEADERS, REFRESHED_COLUMNS
from booksmith.session import shared_dir
from booksmith.sources import csv_files, tables


def test_month_and_day_have_two_digits_at_most(spark):
    texts = ["1/2/2023", "01/02/2023", "001/2/2023", "1/002/2023", "2023-01-02"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").cast("string")).collect()]
    assert got == ["2023-01-02", "2023-01-02", None, None, "2023-01-02"]


def test_a_folder_with_a_ledger_is_refused(spark, sf001):
    target = f"{shared_dir(spark)}/refused-{spark.sparkContext.applicationId}"
    first = ledger.refresh_ledger(spark, sf001, target)
    rows = first.count()
    with pytest.raises(ValueError, match="already holds a ledger"):
        ledger.refresh_ledger(spark, sf001, target)
    assert first.count() == rows


def test_drift_counts_rows(spark):
    stored = spark.createDataFrame([("a", "Cash", "x", 1, True)] * 3 + [("a", "Cash", None, 2, True), ("b", "Loan", "", 1, None)],
                                   "account string, account_type string, owner string, statement_day int, pay_in_full boolean")
    current = spark.createDataFrame([("a", "Cash", "x", 2, True), ("b", "Loan", None, 1, None)], stored.schema)
    got = {(r["account"], r["attribute"]): r["n_rows"] for r in quality.attribute_drift(stored, current).collect()}
    assert got == {("a", "owner"): 1, ("a", "statement_day"): 3}


def test_text_that_looks_like_a_null_survives_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/balances"
    names = ["\\N", "\\\\N", None, "", "N", "a\\N"]
    rows = spark.createDataFrame([(n,) for n in names], "account string").selectExpr("account", "1.5 balance", "date'2024-01-01' as_of")
    csv_files.write_balances_csv(rows, folder)
    back = csv_files.read_balances_csv(spark, folder, [(f.name, f.dataType) for f in rows.schema])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_refresh_from_files_equals_refresh_from_tables(spark, sf001):
    folder = tempfile.mkdtemp(prefix="books-")
    feed = tables.read_feed(spark, sf001)
    inputs = [("feed", feed, FEED_HEADERS), ("accounts", tables.read_accounts(spark, sf001), ACCOUNTS_HEADERS),
              ("balances", tables.read_balances(spark, sf001), BALANCES_HEADERS)]
    for name, rows, headers in inputs:
        # Columns in reverse order.
        (rows.select(*[F.col(c).alias(h) for c, h in reversed(headers.items())])
         .write.options(header=True, escape='"', nullValue="", emptyValue="",
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/{name}"))
    got = ledger.refresh_from_files(spark, tables.read_ledger(spark, sf001), *[f"{folder}/{n}" for n, _, _ in inputs])
    want = ledger.refresh_ledger(spark, sf001).select(*REFRESHED_COLUMNS)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
