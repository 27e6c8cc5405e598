"""Booking exported transactions that came too late for the refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.operators.categorise import auto_categorise
from booksmith.operators.ids import assign_ids
from booksmith.operators.ingest import conform_feed
from booksmith.operators.quality import missed_late_rows
from booksmith.schemas import ACCOUNT_ATTRIBUTES, LEDGER_COLUMNS
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings
from booksmith.sources.monthly_store import add_rows, read_months


def late_ledger_rows(ledger: DataFrame, feed: DataFrame, accounts: DataFrame, rules: DataFrame,
                     settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each missed transaction once, in ledger form and categorised by the rules, without an id."""
    missed = missed_late_rows(feed, accounts, ledger, settings)
    attributes = accounts.select("account", *[F.coalesce(c, F.lit("")).alias(c) if kind == "string" else F.col(c)
                                              for c, kind in accounts.select(*ACCOUNT_ATTRIBUTES).dtypes])
    return auto_categorise(conform_feed(missed, settings).join(attributes, "account").select(*LEDGER_COLUMNS), rules, settings)


def book_late_rows(spark: SparkSession, store: str, feed: DataFrame, accounts: DataFrame, rules: DataFrame,
                   settings: RefreshSettings = DEFAULT_SETTINGS) -> None:
    """Adds the late rows of the feed to a ledger kept by month; booking the same feed again adds nothing.

    Only months that the feed reaches are compared. New rows are numbered above all old ids, in date order.
    """
    ledger = read_months(spark, store)
    earliest = feed.agg(F.trunc(F.min("txn_date"), "month")).first()[0]
    # Nothing is late for a ledger that ends before the feed begins, so its earlier months don't matter.
    late = late_ledger_rows(ledger.where(F.col("month") >= F.lit(earliest)), feed, accounts, rules, settings)
    last_id = ledger.agg(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    numbered = assign_ids(late, ["account", "item", "signed_amount"], buckets=settings.id_buckets)
    add_rows(numbered.withColumn("id", F.col("id") + last_id + 1), store)
