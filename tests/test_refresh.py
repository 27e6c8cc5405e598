"""A hand-worked refresh covering the main edge cases, and the laws of the refresh."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from booksmith.plans.refresh import refresh_ledger
from booksmith.sources import tables

D = dt.date

LEDGER_ROWS = [
    # id, date, account, item, signed, type, category, subcategory, note
    (0, "03/01/2023", "Card", "Gym", -30.00, "Expense", "Health", "Membership", ""),
    (1, "03/02/2023", "Card", "Cafe", -4.00, "Expense", "Food", "Coffee", ""),
    (2, "03/03/2023", "Card", "Cafe", -5.00, "Expense", "Food", "Coffee", ""),
    (3, "03/04/2023", "Card", "Arena", -80.00, "Expense", "Fun", "Event", ""),
    (4, "03/05/2023", "Card", "Arena", -90.00, "Expense", "Fun", "Event", ""),
    (5, "03/06/2023", "Card", "Arena", -9.00, "Expense", "Food", "Snack", ""),
    (6, "03/07/2023", "Broker", "Deposit", 1000.00, "Income", "Investment", "Deposit", ""),
    (7, "03/07/2023", "Pension", "Deposit", 0.10, "Income", "Investment", "Deposit", ""),
    (8, "03/08/2023", "Pension", "Deposit", 0.20, "Income", "Investment", "Deposit", ""),
    (9, "03/09/2023", "Mortgage", "Opening", -5000.00, "Expense", "Loan", "Opening", ""),
    (10, "03/18/2023", "Card", "Metro", -2.75, "Expense", "Travel", "Transit", "back"),
    (11, "03/18/2023", "Card", "Metro", -2.75, "Expense", "Travel", "Transit", "out"),
    (12, "03/19/2023", "Closed", "Fee", -1.00, "Expense", "Bank", "Fee", ""),
    (13, "03/20/2023", "Card", "Cafe", -12.00, "Expense", "Food", "Lunch", ""),
    (None, "03/31/2023", "Card", "Draft", -7.00, "Expense", "", "", ""),
]

FEED_ROWS = [
    ("2023-03-15", "Card", "Cafe", -3.00),
    ("2023-03-16", "Card", "Cafe", -6.00),
    ("2023-03-18", "Card", "Metro", -2.75),
    ("2023-03-20", "Card", "Cafe", -12.00),
    ("2023-03-21", "Card", "Gym", -30.00),
    ("2023-03-21", "Card", "Gym", -30.00),
    ("2023-03-21", "Card", "Arena", -70.00),
    ("2023-03-22", "Checking", "Notice", 0.00),
    ("2023-03-22", "Broker", "Dividend", 8.00),
    ("2023-03-22", "Mortgage", "Payment", 200.00),
    ("2023-03-22", "Unknown", "Shop", -1.00),
]

ACCOUNTS = [("Card", "Credit"), ("Checking", "Cash"), ("Broker", "Investment"),
            ("Pension", "Investment"), ("Fresh", "Investment"), ("Mortgage", "Loan")]

BALANCES = [("Broker", 1050.00), ("Pension", 0.30), ("Mortgage", -4810.00), ("Fresh", 500.00)]

LEDGER_DDL = ("id long, txn_date string, account string, item string, amount double, signed_amount double, "
              "txn_type string, category string, subcategory string, note string, is_subscription boolean, "
              "is_return boolean, account_type string, owner string, statement_day int, pay_in_full boolean, "
              "credit_limit double")


def inputs(spark):
    ledger = spark.createDataFrame(
        [(i, d, a, it, abs(s), s, t, c, sc, n, False, False, None, None, None, None, None)
         for i, d, a, it, s, t, c, sc, n in LEDGER_ROWS], LEDGER_DDL)
    feed = spark.createDataFrame(
        [("export_1.csv", dt.datetime(2023, 3, 23, 8), d, a, it, None, None, s) for d, a, it, s in FEED_ROWS],
        "export_file string, exported_at timestamp, txn_date string, account string, description string, "
        "source_category string, tags string, signed_amount double")
    accounts = spark.createDataFrame([(a, t, None, None, None, None) for a, t in ACCOUNTS],
                                     "account string, account_type string, owner string, statement_day int, "
                                     "pay_in_full boolean, credit_limit double")
    balances = spark.createDataFrame([(a, b, D(2023, 3, 23)) for a, b in BALANCES],
                                     "account string, balance double, as_of date")
    return (tables.clean_ledger(ledger), tables.clean_feed(feed), tables.clean_accounts(accounts),
            tables.clean_balances(balances))


@pytest.fixture(scope="module")
def refreshed(spark):
    ledger, feed, accounts, balances = inputs(spark)
    result = refresh_ledger(spark, ledger, feed, accounts, balances)
    return result.ledger.collect(), (ledger, feed, accounts, balances)


def test_row_count_and_dense_ids(refreshed):
    rows, _ = refreshed
    assert len(rows) == 20
    assert sorted(r.id for r in rows) == list(range(20))
    by_id = sorted(rows, key=lambda r: r.id)
    dates = [r.txn_date for r in by_id]
    assert dates == sorted(dates)


def test_new_rows(refreshed):
    rows, _ = refreshed
    new = sorted((r.txn_date, r.account, r.item, r.signed_amount, r.txn_type, r.category, r.subcategory)
                 for r in rows if r.txn_date >= D(2023, 3, 16) and r.txn_date != D(2023, 3, 18)
                 and r.txn_date != D(2023, 3, 20) and r.txn_date != D(2023, 3, 19))
    expected = sorted([
        (D(2023, 3, 16), "Card", "Cafe", Decimal("-6.00"), "Expense", "Food", "Coffee"),
        (D(2023, 3, 21), "Card", "Arena", Decimal("-70.00"), "Expense", "", ""),
        (D(2023, 3, 21), "Card", "Gym", Decimal("-30.00"), "Expense", "Health", "Membership"),
        (D(2023, 3, 22), "Checking", "Notice", Decimal("0.00"), "Income", "", ""),
        (D(2023, 3, 22), "Mortgage", "Payment", Decimal("200.00"), "Income", "", ""),
        (D(2023, 3, 23), "Broker", "Adjustment", Decimal("50.00"), "Income3", "Investment", "Balance Change"),
        (D(2023, 3, 23), "Mortgage", "Adjustment", Decimal("-10.00"), "Expense3", "Loan", "Balance Change"),
    ])
    assert new == expected


def test_kept_history_and_flags(refreshed):
    rows, _ = refreshed
    assert not [r for r in rows if r.account == "Closed"]
    assert not [r for r in rows if r.item == "Draft"]
    lunch = [r for r in rows if r.txn_date == D(2023, 3, 20)]
    assert [(r.item, r.subcategory) for r in lunch] == [("Cafe", "Lunch")]
    metro = sorted(r.note for r in rows if r.item == "Metro")
    assert metro == ["back", "out"]
    subs = [(r.txn_date, r.item) for r in rows if r.is_subscription]
    assert subs == [(D(2023, 3, 21), "Gym")]


def test_second_refresh_changes_nothing(spark, refreshed):
    rows, (ledger, feed, accounts, balances) = refreshed
    from booksmith.schemas import REFRESHED_SCHEMA

    first = spark.createDataFrame(rows, REFRESHED_SCHEMA)
    again = refresh_ledger(spark, tables.clean_ledger(first), feed, accounts, balances).ledger
    cols = [c for c in first.columns if c not in ("id", "owner")]
    # An adjustment keeps its account's missing owner as null; as history, the next refresh blanks it.
    assert [r.owner for r in rows if r.item == "Adjustment" and r.account == "Broker"] == [None]
    a = sorted((*(r[c] for c in cols), r.owner or "") for r in rows)
    b = sorted((*(r[c] for c in cols), r.owner or "") for r in again.collect())
    assert a == b


def test_totals_equal_balances(spark, refreshed):
    rows, _ = refreshed
    from booksmith.schemas import REFRESHED_SCHEMA

    df = spark.createDataFrame(rows, REFRESHED_SCHEMA)
    totals = {r.account: r.t for r in df.where(F.col("account_type").isin("Investment", "Loan"))
              .groupBy("account").agg(F.sum("signed_amount").alias("t")).collect()}
    assert totals["Broker"] == Decimal("1050.00")
    assert totals["Pension"] == Decimal("0.30")
    assert totals["Mortgage"] == Decimal("-4810.00")
    assert "Fresh" not in totals
