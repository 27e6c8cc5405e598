"""Streaming jobs on small export and page files built by the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from booksmith.plans.refresh import refresh_ledger
from booksmith.schemas import LEDGER_SCHEMA, REFRESHED_COLUMNS
from booksmith.sources import tables
from booksmith.streaming import balances, incremental

HEADER = "Date,Account,Description,Category,Tags,Amount\n"

# Made-up bank export lines for the tests; the last file repeats lines of the first.
EXPORTS = {
    "e1.csv": (1_700_000_000, ["2024-06-01,Card,Cafe,Food,,-4.5", "2024-06-02,Card,\"Shop, Inc\",,,-10",
                               "2024-06-02,Loan A,Payment,,,200"]),
    "e2.csv": (1_700_100_000, ["2024-06-05,Card,Cafe,Food,,-4.5", "2024-06-06,Checking,Salary,,,1000",
                               "bad date,Card,Cafe,,,-1"]),
    "e3.csv": (1_700_200_000, ["2024-06-01,Card,Cafe,Food,,-4.5", "2024-06-09,Card,Gym,,,-30",
                               "2024-06-09,Broker,Dividend,,,5"]),
}


def write_exports(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        stamp, lines = EXPORTS[name]
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(HEADER + "\n".join(lines) + "\n")
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def side_tables(spark):
    accounts = spark.createDataFrame(
        [("Card", "Credit", "Ann", 5, True, 1000.0), ("Checking", "Cash", None, None, None, None),
         ("Loan A", "Loan", "Ann", None, None, None), ("Broker", "Investment", None, None, None, None)],
        "account string, account_type string, owner string, statement_day int, pay_in_full boolean, "
        "credit_limit double")
    bal = spark.createDataFrame([("Loan A", -4000.0, dt.date(2024, 6, 10)), ("Broker", 50.0, dt.date(2024, 6, 10))],
                                "account string, balance double, as_of date")
    ledger = spark.createDataFrame(
        [(1, dt.date(2024, 5, 30), "Card", "Cafe", 4.5, -4.5, "Expense", "Food", "Coffee", "", False, False,
          "Credit", "Ann", 5, True),
         (2, dt.date(2024, 5, 31), "Loan A", "Opening", 4300.0, -4300.0, "Expense", "Loan", "Opening", "", False,
          False, "Loan", "Ann", None, None)],
        LEDGER_SCHEMA.simpleString().replace("struct<", "").rstrip(">").replace(":", " ")
        .replace("decimal(18,2)", "double"))
    return (tables.clean_ledger(ledger.withColumn("credit_limit", F.lit(None).cast("double"))),
            tables.clean_accounts(accounts), tables.clean_balances(bal))


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_one_trigger_equals_batch_refresh(spark, side_tables):
    ledger, accounts, bal = side_tables
    run = tempfile.mkdtemp(prefix="incr-")
    write_exports(f"{run}/in", ["e1.csv", "e2.csv", "e3.csv"])
    streamed = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck",
                                               ledger, accounts, bal)
    batch_feed = tables.clean_feed(
        spark.read.option("header", True).csv(f"{run}/in").select(
            F.col("_metadata.file_name").alias("export_file"),
            F.col("_metadata.file_modification_time").alias("exported_at"),
            F.col("Date").alias("txn_date"), F.col("Account").alias("account"),
            F.col("Description").alias("description"), F.col("Category").alias("source_category"),
            F.col("Tags").alias("tags"), F.col("Amount").alias("signed_amount")))
    expected = refresh_ledger(spark, ledger, batch_feed, accounts, bal).ledger
    assert rows(streamed, REFRESHED_COLUMNS) == rows(expected, REFRESHED_COLUMNS)


def test_reordered_export_and_blank_description_are_folded(spark, side_tables):
    ledger, accounts, bal = side_tables
    run = tempfile.mkdtemp(prefix="incr-")
    write_exports(f"{run}/in", ["e1.csv"])
    # A made-up export of a bank that changed the order of its columns.
    with open(f"{run}/in/e 4.csv", "w") as fh:
        fh.write("Amount,Tags,Category,Description,Account,Date\n-7,,,,Card,2024-06-20\n")
    got = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal,
                                          max_files_per_trigger=1)
    last = got.where("txn_date = '2024-06-20'").collect()
    assert [(r.account, r.item, float(r.signed_amount)) for r in last] == [("Card", "", -7.0)]
    assert got.where("item = 'Shop, Inc'").count() == 1


def test_restart_folds_only_new_files(spark, side_tables):
    ledger, accounts, bal = side_tables
    run = tempfile.mkdtemp(prefix="incr-")
    write_exports(f"{run}/in", ["e1.csv"])
    first = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal)
    first_rows = rows(first, REFRESHED_COLUMNS)
    # Restart with nothing new: the stored ledger is unchanged.
    again = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal)
    assert rows(again, REFRESHED_COLUMNS) == first_rows
    # A new file arrives: exactly one more refresh, on the stored ledger.
    write_exports(f"{run}/in", ["e2.csv"])
    second = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal)
    e2_only = tempfile.mkdtemp(prefix="e2-")
    write_exports(e2_only, ["e2.csv"])
    feed2 = tables.clean_feed(
        spark.read.option("header", True).csv(e2_only).select(
            F.lit("e2.csv").alias("export_file"), F.lit(None).cast("timestamp").alias("exported_at"),
            F.col("Date").alias("txn_date"), F.col("Account").alias("account"),
            F.col("Description").alias("description"), F.col("Category").alias("source_category"),
            F.col("Tags").alias("tags"), F.col("Amount").alias("signed_amount")))
    expected = refresh_ledger(spark, tables.clean_ledger(first), feed2, accounts, bal).ledger
    assert rows(second, REFRESHED_COLUMNS) == rows(expected, REFRESHED_COLUMNS)


def test_unfinished_batch_folder_is_ignored(spark, side_tables):
    ledger, accounts, bal = side_tables
    run = tempfile.mkdtemp(prefix="incr-")
    write_exports(f"{run}/in", ["e1.csv"])
    done = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal)
    expected = rows(done, REFRESHED_COLUMNS)
    # A later trigger that failed mid-write leaves a folder without the completion marker.
    os.makedirs(f"{run}/store/batch=000000000099/ledger.csv")
    job = incremental.IncrementalRefresh(spark, f"{run}/store", ledger, accounts, bal)
    assert rows(job.current(), REFRESHED_COLUMNS) == expected


def test_replayed_trigger_changes_nothing(spark, side_tables):
    ledger, accounts, bal = side_tables
    run = tempfile.mkdtemp(prefix="incr-")
    write_exports(f"{run}/in", ["e1.csv", "e2.csv"])
    first = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal,
                                            max_files_per_trigger=1)
    expected = rows(first, REFRESHED_COLUMNS)
    # As if the query stopped after writing the last trigger's ledger but before committing it.
    commits = sorted(int(n) for n in os.listdir(f"{run}/ck/commits") if n.isdigit())
    os.remove(f"{run}/ck/commits/{commits[-1]}")
    if os.path.exists(f"{run}/ck/commits/.{commits[-1]}.crc"):
        os.remove(f"{run}/ck/commits/.{commits[-1]}.crc")
    again = incremental.incremental_refresh(spark, f"{run}/in", f"{run}/store", f"{run}/ck", ledger, accounts, bal,
                                            max_files_per_trigger=1)
    assert rows(again, REFRESHED_COLUMNS) == expected
    assert sorted(int(n) for n in os.listdir(f"{run}/ck/commits") if n.isdigit()) == commits
