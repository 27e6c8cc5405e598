"""CSV files by header: names taken literally, large files, and files held in table rows."""

import csv
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from booksmith.schemas import ACCOUNTS_HEADERS, BALANCES_HEADERS, FEED_HEADERS
from booksmith.sources import csv_cells, csv_files, tables
from booksmith.sources.tables import MissingColumnsError, RepeatedKeyError

HEADER = "Date,Account,Description,Category,Tags,Amount\n"
NAMES = ["export[1].csv", "export1.csv", "a b+c%20é{x}.csv", "what?.csv", "back\\slash*.csv"]


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports [2024]"
    folder.mkdir()
    for i, name in enumerate(NAMES):
        (folder / name).write_text(HEADER + f"2024-06-01,Card,Shop {i},,,-{i}\n", encoding="utf-8")
    return str(folder)


def test_file_names_are_taken_literally(spark, exports):
    rows = csv_files.scan_feed(spark, exports).collect()
    assert sorted((r.export_file, r.description) for r in rows) == sorted((n, f"Shop {i}") for i, n in enumerate(NAMES))
    alone = csv_files.scan_feed(spark, [os.path.join(exports, NAMES[0])]).collect()
    assert [(r.export_file, r.description) for r in alone] == [(NAMES[0], "Shop 0")]


def test_large_files_are_read_in_splits(spark, tmp_path):
    lines = [f'2024-06-01,Card,"Shop, no {i}",,,{i}\n' for i in range(20_000)]
    (tmp_path / "large.csv").write_text(HEADER + "".join(lines))
    (tmp_path / "quoted header.csv").write_text('"Amount","Tags, and more",Tags,Category,Description,Account,Date\n7,x,t,c,"Shop ""A""",Card,2024-06-02\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        feed = csv_files.scan_feed(spark, str(tmp_path))
        assert feed.where(F.col("export_file") == "large.csv").select(F.spark_partition_id()).distinct().count() > 5
        assert feed.agg(F.count("*"), F.sum("signed_amount")).first()[:] == (20_001, Decimal(sum(range(20_000)) + 7))
        assert feed.where(F.col("signed_amount") == 7).select("description").distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def as_csv(rows, columns, end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(columns)
    writer.writerows([[r.get(c, "") for c in columns] for r in rows])
    return out.getvalue()


def test_files_in_table_rows(spark):
    columns = list(BALANCES_HEADERS.values())
    rows = [{"Account": 'Joint, "old"', "Balance": "1.50", "Last Updated": "2024-07-12"}, {"Account": " two\nlines\r\n,x ", "Balance": "-2"},
            {"Account": "plain", "Last Updated": "2024-07-11"}, {"Account": '"', "Balance": "3"}]
    files = [("a.csv", as_csv(rows[:2], columns), 1), ("b.csv", "﻿" + as_csv(rows[2:], columns[::-1], "\r\n") + "\r\n\r\n", 2), ("empty.csv", ",".join(["New", *columns]), 3)]
    stored = spark.createDataFrame(files, "file_name string, content string, number int")
    found = csv_cells.read_csv_cells(stored, BALANCES_HEADERS, keep=("number",))
    assert found.columns == ["account", "balance", "as_of", "number"]
    expected = [(r["Account"], r.get("Balance"), r.get("Last Updated"), 1 if i < 2 else 2) for i, r in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    with pytest.raises(MissingColumnsError, match="c.csv lacks column.*Balance"):
        csv_cells.read_csv_cells(stored.union(spark.createDataFrame([("c.csv", "Account,Last Updated\nx,\n", 4)], stored.schema)), BALANCES_HEADERS)
    assert csv_cells.read_csv_cells(stored.where("false"), BALANCES_HEADERS).collect() == []


def test_stored_files_equal_a_plain_reader(spark, sf001):
    """Every file of the tables, read again with Python's csv module."""
    for table, headers, start in (("feed_exports", FEED_HEADERS, ""), ("side_files", ACCOUNTS_HEADERS, "account_metadata_"), ("side_files", BALANCES_HEADERS, "investment_balance_")):
        files = tables.read_table(spark, sf001, table, ["file_name", "content"]).where(F.col("file_name").startswith(start))
        expected = [(*[r[h] or None for h in headers.values()], f.file_name) for f in files.collect() for r in csv.DictReader(io.StringIO(f.content, newline=""))]
        found = csv_cells.read_csv_cells(files, headers, keep=("file_name",)).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_repeated_accounts_across_stored_files_are_refused(spark):
    content = as_csv([{"Account": "A"}], list(ACCOUNTS_HEADERS.values()))
    stored = spark.createDataFrame([("1", content), ("2", content)], "file_name string, content string")
    with pytest.raises(RepeatedKeyError):
        tables.reject_repeated(tables.clean_accounts(csv_cells.read_csv_cells(stored, ACCOUNTS_HEADERS)), "account", "accounts")


def test_stored_files_are_taken_apart_once(spark):
    # Made-up files, asked for some of their records.
    stored = spark.createDataFrame([("a.csv", "Account,Balance,Last Updated\nx,1,2024-01-02\ny,2,2024-01-03\n")], "file_name string, content string")
    found = tables.clean_balances(csv_cells.read_csv_cells(stored, BALANCES_HEADERS)).where("as_of > date'2024-01-02'")
    assert [r.account for r in found.collect()] == ["y"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1 and plan.count("from_csv(") == 1


def test_headers_of_a_few_files_need_no_job(spark, tmp_path):
    for n in range(2):
        (tmp_path / f"{n}.csv").write_text(HEADER + "2024-06-01,Card,Cafe,,,-1\n")
    (tmp_path / "empty.csv").write_text("")
    spark.sparkContext.setJobGroup("few headers", "")
    try:
        found = csv_files.scan_feed(spark, [f"file:{path}" for path in tmp_path.iterdir()])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("few headers")
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert found.count() == 2
