"""Ledger jobs: loading, rules, categorising, duplicates, numbering, reconciling, refreshing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booksmith.operators import backtest, categorise, dedup, ids, ingest, reconcile, rules
from booksmith.plans import late_rows
from booksmith.plans import refresh as refresh_plan
from booksmith.schemas import ACCOUNTS_HEADERS, BALANCES_HEADERS, FEED_HEADERS, LEDGER_COLUMNS, REFRESHED_COLUMNS
from booksmith.session import new_output_dir
from booksmith.sources import csv_cells, csv_files, monthly_store, tables
from booksmith.streaming.store import last_batch


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master ledger, typed and cleaned: unnumbered rows dropped, blanks as ""."""
    return tables.read_ledger(spark, tables_dir)


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account metadata; refuses a table in which an account name repeats."""
    return tables.read_accounts(spark, tables_dir)


def load_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported balance snapshot; refuses repeated accounts."""
    return tables.read_balances(spark, tables_dir)


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported line, typed, repeats within and across exports kept."""
    return tables.read_feed(spark, tables_dir)


def category_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each (account, item, type) was given each category pair."""
    return rules.category_votes(tables.read_ledger(spark, tables_dir))


def learn_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual category pair of each (account, item, transaction type)."""
    return rules.learn_rules(tables.read_ledger(spark, tables_dir))


def backtest_category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how often the rules learned from earlier months give a row its actual pair."""
    return backtest.backtest_rules(tables.read_ledger(spark, tables_dir))


def rules_by_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned rules numbered from most to least used, for review."""
    return rules.number_rules(learn_category_rules(spark, tables_dir))


def tied_rule_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose top vote count is shared by several pairs, for settling by hand."""
    return rules.tied_rule_keys(rules.category_votes(tables.read_ledger(spark, tables_dir)))


def keys_without_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that get no rule because an excluded (Event) pair tops their votes."""
    return rules.keys_without_rule(rules.category_votes(tables.read_ledger(spark, tables_dir)))


def auto_categorise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with blank categories filled from rules learned on the same rows."""
    ledger = tables.read_ledger(spark, tables_dir)
    return categorise.auto_categorise(ledger, rules.learn_rules(ledger))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's latest date and the lookback cutoff for exported rows."""
    return ingest.high_water_mark(tables.read_ledger(spark, tables_dir))


def recent_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines the refresh would append, in ledger form."""
    ledger = tables.read_ledger(spark, tables_dir)
    accounts = tables.account_attributes(tables.read_accounts(spark, tables_dir))
    return ingest.recent_feed_rows(tables.read_feed(spark, tables_dir), accounts,
                                   ingest.lookback_cutoff(ledger))


def dedup_keep_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without repeated transactions; every noted row kept."""
    ledger = tables.read_ledger(spark, tables_dir)
    return dedup.dedup_keep_notes(ledger, preferred=["id"]).select(*LEDGER_COLUMNS)


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group of repeated transactions, with rows kept and dropped."""
    return dedup.dedup_report(tables.read_ledger(spark, tables_dir))


def assign_ledger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense new ids 0..n-1 in date order (null dates first), beside the old id."""
    ledger = tables.read_ledger(spark, tables_dir).withColumn("old_id", F.col("id"))
    numbered = ids.assign_ids(ledger.drop("id"), ["account", "item", "signed_amount", "note", "old_id"],
                              id_column="new_id")
    return numbered.select(F.col("old_id").alias("id"), "txn_date", "new_id")


def _current_ledger(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ledger without repeated transactions, and the accounts."""
    return dedup.dedup_keep_notes(tables.read_ledger(spark, tables_dir), preferred=["id"]), tables.read_accounts(spark, tables_dir)


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked total of each investment and loan account after cleaning and dedup."""
    return reconcile.account_totals(*_current_ledger(spark, tables_dir)).select("account", "account_type", "n_rows", "booked_total")


def reconcile_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustment rows that bring booked totals to the reported balances."""
    current, accounts = _current_ledger(spark, tables_dir)
    return reconcile.reconcile(current, tables.read_balances(spark, tables_dir), accounts)


def refresh_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full refresh; writes the new ledger as headed CSV and returns it read back."""
    result = refresh_plan.refresh_ledger(
        spark,
        tables.read_ledger(spark, tables_dir),
        tables.read_feed(spark, tables_dir),
        tables.read_accounts(spark, tables_dir),
        tables.read_balances(spark, tables_dir),
        output_dir=output_dir,
    )
    return result.ledger.select(*REFRESHED_COLUMNS)


def refresh_from_files(spark: SparkSession, ledger: DataFrame, exports: str, accounts: str, balances: str,
                       output_dir: str | None = None) -> DataFrame:
    """The full refresh from folders of CSV files, as banks and workbooks export them.

    Columns are found by their headers in every file; a file that lacks one fails the refresh.
    """
    result = refresh_plan.refresh_ledger(spark, ledger, csv_files.scan_feed(spark, exports), csv_files.scan_accounts(spark, accounts),
                                         csv_files.scan_balances(spark, balances), output_dir=output_dir)
    return result.ledger.select(*REFRESHED_COLUMNS)


def refresh_from_exports_folder(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full refresh from CSV files that lie in tables: bank exports, and files of accounts and balances.

    `feed_exports` has the exports, `side_files` the others, told apart by the beginning of their names.
    """
    exports = tables.read_table(spark, tables_dir, "feed_exports", ["file_name", "exported_at", "content"])
    side = tables.read_table(spark, tables_dir, "side_files", ["file_name", "content"])
    feed = csv_cells.read_csv_cells(exports, FEED_HEADERS, keep=("file_name", "exported_at")).withColumnRenamed("file_name", "export_file")
    accounts = tables.clean_accounts(csv_cells.read_csv_cells(side.where(F.col("file_name").startswith("account_metadata_")), ACCOUNTS_HEADERS))
    balances = tables.clean_balances(csv_cells.read_csv_cells(side.where(F.col("file_name").startswith("investment_balance_")), BALANCES_HEADERS))
    result = refresh_plan.refresh_ledger(
        spark,
        tables.read_ledger(spark, tables_dir),
        tables.clean_feed(feed.withColumn("description", F.coalesce("description", F.lit("")))),
        tables.reject_repeated(accounts, "account", "accounts"),
        tables.reject_repeated(balances, "account", "balances"),
        output_dir=output_dir,
    )
    return result.ledger.select(*REFRESHED_COLUMNS)


def book_late_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The ledger kept by month, once transactions that came too late for the refresh are booked.

    A store that is given and holds a ledger is added to; else it starts as the ledger table.
    """
    store = store or new_output_dir(spark, "monthly-ledger")
    if last_batch(spark, store) < 0:
        monthly_store.add_rows(tables.read_ledger(spark, tables_dir), store)
    known = rules.learn_rules(monthly_store.read_months(spark, store))
    late_rows.book_late_rows(spark, store, tables.read_feed(spark, tables_dir), tables.read_accounts(spark, tables_dir), known)
    return monthly_store.read_months(spark, store).select(*LEDGER_COLUMNS)
