"""Admitting exported lines into the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.functions.money import split_amount
from booksmith.schemas import ACCOUNT_ATTRIBUTES
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings


def high_water_mark(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: the latest valid date of the ledger and the lookback cutoff."""
    latest = F.max("txn_date")
    return ledger.agg(latest.alias("latest_date"),
                      F.date_sub(latest, settings.lookback_days).alias("cutoff"))


def lookback_cutoff(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> Column:
    """The cutoff as a scalar subquery, so the plan stays one lazy query."""
    return ledger.select(F.date_sub(F.max("txn_date"), settings.lookback_days)).scalar()


def admit_after(cutoff: Column) -> Column:
    """Rows dated strictly after the cutoff; every row when there is no cutoff (empty ledger)."""
    return cutoff.isNull() | (F.col("txn_date") > cutoff)


def classify_direction(signed: Column, settings: RefreshSettings = DEFAULT_SETTINGS) -> Column:
    """Negative is an expense; positive, zero and null are income."""
    return F.when(signed < 0, F.lit(settings.expense_type)).otherwise(F.lit(settings.income_type))


def conform_feed(feed: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Feed lines in ledger form, without account attributes."""
    signed, magnitude = split_amount("signed_amount")
    return feed.select(
        F.lit(None).cast("long").alias("id"),
        "txn_date",
        "account",
        F.col("description").alias("item"),
        magnitude.alias("amount"),
        signed.alias("signed_amount"),
        classify_direction(signed, settings).alias("txn_type"),
        F.lit("").alias("category"),
        F.lit("").alias("subcategory"),
        F.lit("").alias("note"),
        F.lit(False).alias("is_subscription"),
        F.lit(False).alias("is_return"),
    )


def appendable_type(settings: RefreshSettings = DEFAULT_SETTINGS) -> Column:
    """Account types whose exported lines are appended: not null and not the excluded one."""
    return F.col("account_type") != settings.excluded_feed_account_type


def recent_feed_rows(feed: DataFrame, accounts: DataFrame, cutoff: Column,
                     settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines of linked, appendable accounts dated after the cutoff, in ledger form."""
    attrs = accounts.select("account", *ACCOUNT_ATTRIBUTES)
    shaped = conform_feed(feed.where(admit_after(cutoff)), settings)
    joined = shaped.join(attrs, "account", "inner").where(appendable_type(settings))
    return joined.select(*[c for c in shaped.columns if c != "id"], *ACCOUNT_ATTRIBUTES)
