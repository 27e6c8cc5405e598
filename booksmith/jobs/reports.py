"""Review jobs around the refresh: what it drops, what it risks, what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booksmith.jobs import ledger as ledger_jobs
from booksmith.operators import quality
from booksmith.plans import refresh as refresh_plan
from booksmith.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, REFRESHED_COLUMNS
from booksmith.session import new_output_dir
from booksmith.sources import csv_files, tables


def quarantine_feed_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exported lines that cannot be folded in, with the first reason; written apart from the ledger."""
    bad = quality.quarantine_feed_rows(tables.raw_feed(spark, tables_dir),
                                       tables.read_accounts(spark, tables_dir, check_unique=False))
    target = output_dir or new_output_dir(spark, "quarantine/feed")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that cleaning drops (no id) or damages (bad date, no amount)."""
    return quality.quarantine_ledger_rows(tables.raw_ledger(spark, tables_dir))


def unknown_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger and feed rows of accounts missing from the metadata, per source and account."""
    return quality.unknown_account_rows(tables.read_ledger(spark, tables_dir), tables.read_feed(spark, tables_dir),
                                        tables.read_accounts(spark, tables_dir, check_unique=False))


def unbooked_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported balances that reconciliation cannot post, with the reason."""
    return quality.unbooked_balances(tables.read_balances(spark, tables_dir, check_unique=False),
                                     tables.read_accounts(spark, tables_dir, check_unique=False),
                                     tables.read_ledger(spark, tables_dir))


def lagging_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose latest booked date trails the ledger's by five days or more."""
    return quality.lagging_accounts(tables.read_ledger(spark, tables_dir),
                                    tables.read_accounts(spark, tables_dir, check_unique=False))


def attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose stored account attributes differ from the current metadata."""
    return quality.attribute_drift(tables.read_ledger(spark, tables_dir),
                                   tables.read_accounts(spark, tables_dir, check_unique=False))


def missed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported transactions too old for the lookback that the ledger does not hold."""
    return quality.missed_late_rows(tables.read_feed(spark, tables_dir),
                                    tables.read_accounts(spark, tables_dir, check_unique=False),
                                    tables.read_ledger(spark, tables_dir))


def export_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, lines already delivered by earlier exports."""
    return quality.export_overlap(tables.read_feed(spark, tables_dir))


def estimate_rule_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct rule keys and voted pairs, to size the rules table."""
    return quality.estimate_rule_keys(tables.read_ledger(spark, tables_dir))


def approx_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items carrying at least 1% of the ledger's rows, to plan for skew."""
    return quality.hot_items(tables.read_ledger(spark, tables_dir))


def verify_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a refresh, each reconcilable account's booked total against its balance."""
    refreshed = ledger_jobs.refresh_ledger(spark, tables_dir)
    return quality.verify_reconciled(refreshed, tables.read_balances(spark, tables_dir))


def ledger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh changes, per transaction, as a merge set."""
    before = tables.read_ledger(spark, tables_dir)
    after = ledger_jobs.refresh_ledger(spark, tables_dir)
    return quality.ledger_changes(before, after)


def build_ledger_from_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """First run: a ledger built from the exports alone."""
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    result = refresh_plan.refresh_ledger(spark, empty, tables.read_feed(spark, tables_dir),
                                         tables.read_accounts(spark, tables_dir),
                                         tables.read_balances(spark, tables_dir), output_dir=output_dir)
    return result.ledger.select(*REFRESHED_COLUMNS)


def write_ledger_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned ledger written as workbook-headed CSV, returned as read back."""
    target = output_dir or new_output_dir(spark, "ledger-csv")
    csv_files.write_ledger_csv(tables.read_ledger(spark, tables_dir).orderBy("id"), target, LEDGER_COLUMNS)
    return csv_files.read_ledger_csv(spark, target, LEDGER_COLUMNS)


def respelled_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the refreshed ledger books more than once, as only case or spacing of the item differ."""
    return quality.respelled_duplicates(ledger_jobs.refresh_ledger(spark, tables_dir))
