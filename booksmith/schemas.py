"""Column names, Spark types and the external (workbook / CSV) headers."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Cleaned ledger, as every ledger operator expects it.
LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("txn_date", T.DateType()),
    ("account", T.StringType()),
    ("item", T.StringType()),
    ("amount", MONEY),
    ("signed_amount", MONEY),
    ("txn_type", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("note", T.StringType()),
    ("is_subscription", T.BooleanType()),
    ("is_return", T.BooleanType()),
    ("account_type", T.StringType()),
    ("owner", T.StringType()),
    ("statement_day", T.IntegerType()),
    ("pay_in_full", T.BooleanType()),
]
LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LEDGER_FIELDS])

# A refreshed ledger also carries the account's credit limit.
REFRESHED_FIELDS = LEDGER_FIELDS + [("credit_limit", T.DoubleType())]
REFRESHED_COLUMNS = [name for name, _ in REFRESHED_FIELDS]
REFRESHED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REFRESHED_FIELDS])

# Text columns of the ledger; blank tokens in them become "".
LEDGER_TEXT_COLUMNS = [n for n, t in LEDGER_FIELDS if isinstance(t, T.StringType)]

# Account attributes copied onto ledger rows (a type-1 dimension).
ACCOUNT_ATTRIBUTES = ["account_type", "owner", "statement_day", "pay_in_full", "credit_limit"]

ACCOUNTS_FIELDS: list[tuple[str, T.DataType]] = [
    ("account", T.StringType()),
    ("account_type", T.StringType()),
    ("owner", T.StringType()),
    ("statement_day", T.IntegerType()),
    ("pay_in_full", T.BooleanType()),
    ("credit_limit", MONEY),
]
ACCOUNTS_COLUMNS = [n for n, _ in ACCOUNTS_FIELDS]

BALANCES_FIELDS: list[tuple[str, T.DataType]] = [
    ("account", T.StringType()),
    ("balance", MONEY),
    ("as_of", T.DateType()),
]
BALANCES_COLUMNS = [n for n, _ in BALANCES_FIELDS]

FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("export_file", T.StringType()),
    ("exported_at", T.TimestampType()),
    ("txn_date", T.DateType()),
    ("account", T.StringType()),
    ("description", T.StringType()),
    ("source_category", T.StringType()),
    ("tags", T.StringType()),
    ("signed_amount", MONEY),
]
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]

# Keys of the learned category rules and of the duplicate groups.
RULE_KEYS = ["account", "item", "txn_type"]
PAIR_COLUMNS = ["category", "subcategory"]
DEDUP_KEYS = ["txn_date", "account", "item", "signed_amount"]

# Workbook headers of the ledger, in written order (ID first).
LEDGER_HEADERS = {
    "id": "ID",
    "txn_date": "Date",
    "account": "Account",
    "item": "Item",
    "amount": "Amount",
    "signed_amount": "Real Amount",
    "txn_type": "Transaction Type",
    "category": "Categories",
    "subcategory": "Categories 2",
    "note": "Note",
    "is_subscription": "Subscriptions",
    "is_return": "Return",
    "account_type": "Account Type",
    "owner": "Owner",
    "statement_day": "Statement Day",
    "pay_in_full": "Pay In Full",
    "credit_limit": "Limit",
}

# Headers of the account metadata CSV.
ACCOUNTS_HEADERS = {
    "account": "Account",
    "account_type": "Account Type",
    "owner": "Owner",
    "statement_day": "Statement Day",
    "pay_in_full": "Pay In Full",
    "credit_limit": "Limit",
}

# Headers of a bank export CSV.
FEED_HEADERS = {
    "txn_date": "Date",
    "account": "Account",
    "description": "Description",
    "source_category": "Category",
    "tags": "Tags",
    "signed_amount": "Amount",
}

# Headers of the balance snapshot CSV.
BALANCES_HEADERS = {"account": "Account", "balance": "Balance", "as_of": "Last Updated"}

# Headers of the misclassification report.
ERROR_REPORT_HEADERS = {
    "id": "ID",
    "item": "Item",
    "account": "Account",
    "signed_amount": "Real Amount",
    "txn_type": "Transaction Type",
    "account_type": "Account Type",
    "predicted_category": "Predicted Categories",
    "predicted_subcategory": "Predicted Categories 2",
    "actual_category": "Actual Categories",
    "actual_subcategory": "Actual Categories 2",
}


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])
