"""Dashboard jobs over the cleaned ledger, or over the ledger that a refresh gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booksmith.jobs.ledger import refresh_ledger
from booksmith.operators import dashboard, dedup
from booksmith.sources import tables


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Double imports would inflate spending, so repeated transactions are removed first.
    return dedup.dedup_keep_notes(tables.read_ledger(spark, tables_dir), preferred=["id"])


def monthly_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, money spent and net per month and category pair, adjustments excluded."""
    return dashboard.monthly_category_totals(_ledger(spark, tables_dir))


def subscription_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring charges per account and item: how many, since when, the latest and the total."""
    return dashboard.subscription_summary(_ledger(spark, tables_dir))


def monthly_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end booked balance of every account in the refreshed ledger."""
    return dashboard.monthly_account_balances(refresh_ledger(spark, tables_dir))


def card_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit card's statements from the refreshed ledger."""
    return dashboard.card_statements(refresh_ledger(spark, tables_dir))


def find_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of the refreshed ledger that recur every month, flagged or not."""
    return dashboard.find_subscriptions(refresh_ledger(spark, tables_dir))
