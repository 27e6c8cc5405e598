"""Readers and writers at the edges: workbooks, CSV round trips, exports by header, listings."""

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from booksmith.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from booksmith.sources import csv_files, listings, tables, workbooks
from booksmith.sources.tables import MissingColumnsError, RepeatedKeyError

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
      'content-types"></Types>')
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_workbook(path):
    """A two-sheet workbook made up for the test: shared and inline strings, a skipped cell, dates."""
    headers = ["ID", "Date", "Account", "Item", "Amount", "Real Amount", "Transaction Type", "Categories",
               "Categories 2", "Note", "Subscriptions", "Return", "Account Type", "Owner", "Statement Day",
               "Pay In Full"]
    shared = headers + ["Card", "Cafe", "Expense", "Food", "NaN"]
    si = "".join(f"<si><t>{s}</t></si>" for s in shared)
    cols = [chr(65 + i) for i in range(len(headers))]
    head = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate(cols))
    r2 = ('<c r="A2"><v>7.0</v></c><c r="B2"><v>44986</v></c><c r="C2" t="s"><v>16</v></c>'
          '<c r="D2" t="inlineStr"><is><t>Café, "Corner"</t></is></c><c r="E2"><v>4.5</v></c>'
          '<c r="F2"><v>-4.5</v></c><c r="G2" t="s"><v>18</v></c><c r="H2" t="s"><v>19</v></c>'
          '<c r="J2" t="s"><v>20</v></c><c r="K2" t="b"><v>1</v></c>')
    r3 = ('<c r="B3"><v>44987</v></c><c r="C3" t="s"><v>16</v></c><c r="D3" t="s"><v>17</v></c>'
          '<c r="F3"><f>-2*1</f><v>-2</v></c><c r="G3" t="s"><v>18</v></c>')
    r4 = ('<c r="A4"><v>9</v></c><c r="B4" t="str"><v>03/05/2023</v></c><c r="C4" t="s"><v>16</v></c>'
          '<c r="D4" t="s"><v>17</v></c><c r="F4"><v>-3</v></c><c r="G4" t="s"><v>18</v></c>')
    sheet = f'<worksheet {NS}><sheetData><row r="1">{head}</row><row r="2">{r2}</row><row r="3">{r3}</row>' \
            f'<row r="4">{r4}</row></sheetData></worksheet>'
    other = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>' \
            f'</sheetData></worksheet>'
    book = (f'<workbook {NS} {RNS}><sheets><sheet name="Summary" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Master Ledger" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", CT)
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", other)
        zf.writestr("xl/worksheets/sheet2.xml", sheet)


def test_workbook_ledger(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    make_workbook(os.path.join(folder, "Master Ledger.xlsx"))
    rows = sorted(workbooks.scan_ledger_workbooks(spark, folder).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [7, 9]
    first = rows[0]
    assert first.txn_date == dt.date(2023, 3, 1)
    assert first.item == 'Café, "Corner"'
    assert first.signed_amount == Decimal("-4.50") and first.amount == Decimal("4.50")
    assert first.note == "" and first.subcategory == ""
    assert first.is_subscription is True and first.is_return is False
    assert rows[1].txn_date == dt.date(2023, 3, 5)


def ledger_rows(spark):
    # Made-up ledger rows with awkward text for the round trip.
    data = [
        (1, dt.date(2023, 1, 2), "Card", 'Shop, "The"', Decimal("1.50"), Decimal("-1.50"), "Expense", "", "",
         "line one\nline two", False, True, "Credit", "", None, None),
        (2, None, " Card ", "Café  ", None, None, "Income", "Food", "Coffee", "", True, False, "", "Ann",
         12, False),
        (3, dt.date(2024, 6, 30), "Bank & Co", "Å", Decimal("0.00"), Decimal("0.00"), "Income3", "x", "y",
         "  padded  ", False, False, "Loan", "Ø", 1, True),
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_ledger_csv_round_trip(spark):
    df = ledger_rows(spark)
    out = tempfile.mkdtemp(prefix="csv-") + "/ledger"
    csv_files.write_ledger_csv(df, out, LEDGER_COLUMNS)
    back = csv_files.read_ledger_csv(spark, out, LEDGER_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]).readline()
    assert header.startswith("ID,Date,Account,Item,Amount,Real Amount,Transaction Type,Categories,Categories 2")


def test_exports_read_by_header(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('Date,Account,Description,Category,Tags,Amount\n2024-06-01,Card,"Shop, Inc",Food,,-4.5\n')
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("Amount,Tags,Category,Description,Account,Date\n12,t,Pay,Salary,Checking,06/02/2024\n")
    feed = csv_files.scan_feed(spark, folder)
    got = sorted((r.export_file, r.txn_date, r.account, r.description, r.signed_amount) for r in feed.collect())
    assert got == [("a.csv", dt.date(2024, 6, 1), "Card", "Shop, Inc", Decimal("-4.50")),
                   ("b.csv", dt.date(2024, 6, 2), "Checking", "Salary", Decimal("12.00"))]
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("Date,Account,Amount\n2024-06-01,Card,1\n")
    with pytest.raises(MissingColumnsError):
        csv_files.scan_feed(spark, folder)


def test_accounts_reject_repeats(spark):
    folder = tempfile.mkdtemp(prefix="acc-")
    with open(os.path.join(folder, "accounts.csv"), "w") as fh:
        fh.write("Account,Account Type,Owner,Statement Day,Pay In Full,Limit\nA,Cash,,,,\nA,Loan,,,,\n")
    with pytest.raises(RepeatedKeyError):
        csv_files.scan_accounts(spark, folder)


def test_missing_ledger_column_fails(spark):
    df = ledger_rows(spark).drop("note")
    with pytest.raises(MissingColumnsError):
        tables.clean_ledger(df)


def test_manifest_listing(spark):
    folder = tempfile.mkdtemp(prefix="local-")
    for name, stamp in [("Master Ledger.xlsx", 1_700_000_000), ("notes.txt", 1_600_000_000)]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x")
        os.utime(os.path.join(folder, name), (stamp, stamp))
    got = {r.name: r.modified for r in listings.scan_manifest(spark, folder, "f1").collect()}
    assert got == {"Master Ledger.xlsx": dt.datetime(2023, 11, 14, 22, 13, 20),
                   "notes.txt": dt.datetime(2020, 9, 13, 12, 26, 40)}
    assert listings.scan_manifest(spark, folder, "f1").where(F.col("folder_id") != "f1").count() == 0


def test_user_ledger_csv_by_header(spark):
    folder = tempfile.mkdtemp(prefix="ledger-csv-")
    # A made-up ledger export with columns in another order, blank cells and NaN text.
    header = ("Item,ID,Date,Account,Amount,Real Amount,Transaction Type,Categories,Categories 2,Note,"
              "Subscriptions,Return,Account Type,Owner,Statement Day,Pay In Full\n")
    lines = ['"Shop, The",7,3/4/2023,Card,4.50,-4.50,Expense,NaN,,,True,,Credit,nan,5,false\n',
             "Gym,,2023-03-05,Card,30,-30,Expense,Health,Membership,,,,Credit,,,\n",
             "Fee,9,02/30/2023,Card,1,-1,Expense,Bank,Fee,late,false,false,Credit,Ann,,\n"]
    with open(os.path.join(folder, "ledger.csv"), "w") as fh:
        fh.write(header + "".join(lines))
    rows = sorted(csv_files.scan_ledger_csv(spark, folder).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [7, 9]
    first, second = rows
    assert (first.item, first.txn_date, first.category, first.owner) == ("Shop, The", dt.date(2023, 3, 4), "", "")
    assert first.is_subscription is True and first.is_return is False and first.statement_day == 5
    assert second.txn_date is None and second.note == "late" and second.signed_amount == Decimal("-1.00")
