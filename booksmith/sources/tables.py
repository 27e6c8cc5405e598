"""Typed, cleaned views of the ledger tables.

Each reader selects columns by name (so a reordered file is read correctly)
and fails on a missing column.  The ``clean_*`` functions take any
DataFrame with those columns, so Parquet tables, CSV exports and written
ledgers share one code path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booksmith.functions.dates import parse_date
from booksmith.functions.money import to_money
from booksmith.functions.text import blank_text
from booksmith.schemas import (
    ACCOUNTS_FIELDS,
    BALANCES_FIELDS,
    FEED_FIELDS,
    LEDGER_COLUMNS,
    LEDGER_FIELDS,
    LEDGER_TEXT_COLUMNS,
)
from booksmith.session import table_path
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings


class MissingColumnsError(ValueError):
    pass


class RepeatedKeyError(ValueError):
    pass


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks column(s): {', '.join(missing)}")


def reject_repeated(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail if ``key`` repeats; the check is one distributed aggregate."""
    repeated = (df.groupBy(key).count().where(F.col("count") > 1)
                .select(key).limit(5).collect())
    if repeated:
        names = ", ".join(repr(r[0]) for r in repeated)
        raise RepeatedKeyError(f"{what}: {key} repeats ({names})")
    return df


def _typed(df: DataFrame, name: str, data_type: T.DataType) -> F.Column:
    source = df.schema[name].dataType
    c = F.col(name)
    if source == data_type:
        return c.alias(name)
    if isinstance(data_type, T.DateType):
        return parse_date(c, source).alias(name)
    if isinstance(data_type, T.DecimalType):
        return to_money(c).alias(name)
    return c.try_cast(data_type).alias(name)


# ---------------------------------------------------------------- ledger

RAW_LEDGER_COLUMNS = LEDGER_COLUMNS + ["credit_limit"]


def clean_ledger(raw: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ledger as the refresh expects it.

    Unnumbered rows are dropped (the id is kept as the old row number),
    dates are parsed (invalid ones become null and the row stays), money
    becomes decimal(18,2), null / ``NaN`` / ``nan`` text becomes "", null
    flags become false, and the stored credit limit is dropped.
    """
    require_columns(raw, RAW_LEDGER_COLUMNS[:-1], "ledger")
    types = dict(LEDGER_FIELDS)
    cols = []
    for name in LEDGER_COLUMNS:
        c = _typed(raw, name, types[name])
        if name in LEDGER_TEXT_COLUMNS:
            c = blank_text(c, settings.blank_tokens).alias(name)
        elif name in ("is_subscription", "is_return"):
            c = F.coalesce(c, F.lit(False)).alias(name)
        cols.append(c)
    return raw.where(F.col("id").isNotNull()).select(*cols)


def read_ledger(spark: SparkSession, tables_dir: str,
                settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    return clean_ledger(spark.read.parquet(table_path(tables_dir, "ledger")), settings)


def raw_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "ledger"))
    require_columns(df, RAW_LEDGER_COLUMNS[:-1], "ledger")
    return df


# ---------------------------------------------------------------- accounts

def clean_accounts(raw: DataFrame) -> DataFrame:
    """Account metadata with declared types; text is kept exactly."""
    require_columns(raw, [n for n, _ in ACCOUNTS_FIELDS], "accounts")
    return raw.select(*[_typed(raw, n, t) for n, t in ACCOUNTS_FIELDS])


def read_accounts(spark: SparkSession, tables_dir: str, check_unique: bool = True) -> DataFrame:
    df = clean_accounts(spark.read.parquet(table_path(tables_dir, "accounts")))
    if check_unique:
        reject_repeated(df, "account", "accounts")
    return df


def account_attributes(accounts: DataFrame) -> DataFrame:
    """Accounts with the credit limit as a double, the form ledger rows carry."""
    return accounts.select("account", "account_type", "owner", "statement_day", "pay_in_full",
                           F.col("credit_limit").cast("double").alias("credit_limit"))


# ---------------------------------------------------------------- balances

def clean_balances(raw: DataFrame) -> DataFrame:
    require_columns(raw, [n for n, _ in BALANCES_FIELDS], "balances")
    return raw.select(*[_typed(raw, n, t) for n, t in BALANCES_FIELDS])


def read_balances(spark: SparkSession, tables_dir: str, check_unique: bool = True) -> DataFrame:
    df = clean_balances(spark.read.parquet(table_path(tables_dir, "balances")))
    if check_unique:
        reject_repeated(df, "account", "balances")
    return df


# ---------------------------------------------------------------- feed

def clean_feed(raw: DataFrame) -> DataFrame:
    """Bank export lines, typed; every line stays, repeats included."""
    require_columns(raw, [n for n, _ in FEED_FIELDS], "feed")
    return raw.select(*[_typed(raw, n, t) for n, t in FEED_FIELDS])


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_feed(spark.read.parquet(table_path(tables_dir, "feed")))


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "feed"))
    require_columns(df, [n for n, _ in FEED_FIELDS], "feed")
    return df


# ---------------------------------------------------------------- other tables

def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    require_columns(df, columns, name)
    return df.select(*columns)
